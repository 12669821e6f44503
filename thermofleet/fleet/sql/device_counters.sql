SELECT mac_address, counter_name, max(hours) AS hours
FROM main_units UNPIVOT INCLUDE NULLS (
    hours FOR counter_name IN (hrshifan, hrslofan, hrslohtr, hrsuphtr, hrs_comp)
)
GROUP BY ALL
