-- Changes from the old catalog build to the new one per (title, volume), with the surviving values.
SELECT coalesce(n.title, o.title) AS title, coalesce(n.volume, o.volume) AS volume,
    CASE WHEN o.title IS NULL THEN 'insert'
         WHEN n.title IS NULL THEN 'delete'
         WHEN o.id IS DISTINCT FROM n.id OR o.quantity IS DISTINCT FROM n.quantity
              OR o.price IS DISTINCT FROM n.price OR o.price_unit IS DISTINCT FROM n.price_unit
              OR o.link IS DISTINCT FROM n.link OR o.img_link IS DISTINCT FROM n.img_link THEN 'update'
         ELSE 'same' END AS action,
    CASE WHEN n.title IS NULL THEN o.id ELSE n.id END AS id,
    CASE WHEN n.title IS NULL THEN o.quantity ELSE n.quantity END AS quantity,
    CASE WHEN n.title IS NULL THEN o.price ELSE n.price END AS price,
    CASE WHEN n.title IS NULL THEN o.price_unit ELSE n.price_unit END AS price_unit,
    CASE WHEN n.title IS NULL THEN o.link ELSE n.link END AS link,
    CASE WHEN n.title IS NULL THEN o.img_link ELSE n.img_link END AS img_link
FROM old_catalog o FULL OUTER JOIN new_catalog n ON o.title = n.title AND o.volume = n.volume
