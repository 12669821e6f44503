SELECT * FROM greatest_versions
