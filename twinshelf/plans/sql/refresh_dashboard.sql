SELECT tile_no, tile_name, row_count, coalesce(items, 0)::BIGINT AS item_total
FROM (
    SELECT 1, 'match_statistics', count(*), sum(total_matches) FROM match_statistics
    UNION ALL SELECT 2, 'confidence_share', count(*), sum(match_count) FROM confidence_share
    UNION ALL SELECT 3, 'similarity_histogram', count(*), sum(match_count) FROM similarity_histogram
    UNION ALL SELECT 4, 'price_position_summary', count(*), sum(product_count) FROM price_position_summary
    UNION ALL SELECT 5, 'category_competitiveness', count(*), sum(product_count) FROM category_competitiveness
    UNION ALL SELECT 6, 'top_price_gaps', count(*), count(*) FROM top_price_gaps
    UNION ALL SELECT 7, 'category_distribution', count(*), sum(product_count) FROM category_distribution
    UNION ALL SELECT 8, 'truth_label_share', count(*), sum(match_count) FROM truth_label_share
) AS tiles(tile_no, tile_name, row_count, items)
