-- The id to keep per group of documents equal in name, kind and location.
SELECT _id AS place_id,
    min(_id) OVER (PARTITION BY name, kind, location) AS keep_id,
    count(*) OVER (PARTITION BY name, kind, location) AS duplicates
FROM places
