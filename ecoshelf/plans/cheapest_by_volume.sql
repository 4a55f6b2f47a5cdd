-- The ten cheapest priced catalog rows per volume.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY volume ORDER BY price_unit, title) AS rank
    FROM catalog WHERE price_unit IS NOT NULL
)
SELECT volume, rank::INTEGER AS rank, title, id, price, price_unit FROM ranked WHERE rank <= 10
