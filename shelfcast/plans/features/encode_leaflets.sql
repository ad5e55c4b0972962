SELECT src_ord, p.leaflet AS leaflet_text,
    coalesce(list_position(['themed', 'weekly', 'short'], p.leaflet), 0) AS leaflet
FROM price_history p
