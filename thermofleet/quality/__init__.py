"""Data quality checks for reports, report delivery and sensors."""
