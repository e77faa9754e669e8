SELECT DISTINCT target, page AS url FROM page_flows WHERE page IS NOT NULL
