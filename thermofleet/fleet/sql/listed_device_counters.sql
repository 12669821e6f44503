SELECT selection_id, counter_name, max(hours) AS hours,
    count(DISTINCT mac_address) FILTER (hours IS NOT NULL) AS modules
FROM main_units UNPIVOT INCLUDE NULLS (
    hours FOR counter_name IN (hrshifan, hrslofan, hrslohtr, hrsuphtr, hrs_comp)
)
JOIN clicked USING (mac_address)
GROUP BY ALL
