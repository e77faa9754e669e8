SELECT target, '20161024_20161030_' || replace(target, '||', '_') AS label, report, direction, item, pv
FROM (
    SELECT 'total' AS report, target, 'source' AS direction, '' AS item, inbound_pv AS pv FROM flow_totals
    UNION ALL SELECT 'total', target, 'destination', '', outbound_pv FROM flow_totals
    UNION ALL SELECT 'category', * FROM flow_by_category
    UNION ALL SELECT 'page_type', * FROM flow_by_page_type
)
