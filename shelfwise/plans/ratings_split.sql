-- Interaction triples with their md5 train/test side.
SELECT u.num AS num_id, p.num AS num_product, r.rating,
       CASE WHEN substr(md5('42:' || u.num || ':' || p.num), 1, 4) < 'cccd'
            THEN 'train' ELSE 'test' END AS side
FROM reviews r
JOIN users u ON r.user_id = u.user_id
JOIN products p ON r.parent_asin = p.parent_asin
WHERE r.rating IS NOT NULL
