WITH RECURSIVE vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids AS (
    SELECT 0 AS step, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, vector AS centroid
    FROM vectors
    QUALIFY cluster < 16
    UNION ALL (
        WITH nearest AS (
            SELECT vector, cluster,
                   list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i]))) AS distance
            FROM vectors, centroids
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
        ), means AS (
            SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT cluster, unnest(vector) AS x, unnest(range(64)) AS place FROM nearest)
            GROUP BY cluster, place
        )
        SELECT step + 1, cluster, coalesce(moved, centroid)
        FROM centroids
        LEFT JOIN (SELECT cluster, list(mean ORDER BY place) AS moved FROM means GROUP BY cluster) USING (cluster)
        WHERE step < 3
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids
    WHERE step = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
