-- Report labels of each SKU: its brand, and its upper-cased segment for innovation segments.
SELECT sku, brand, category, tons_per_case, false AS is_overlay FROM ({{material_current}})
UNION ALL
SELECT sku, upper(market_segment), category, tons_per_case, true FROM ({{material_current}})
WHERE contains(market_segment, 'Innovation')
