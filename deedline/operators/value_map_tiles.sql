-- uses: core_tables
, bounds AS (
  SELECT town, quantile_cont(CAST(sale_amount AS DOUBLE), [0.25, 0.5, 0.75]) AS q FROM clean WHERE sale_amount > 0 GROUP BY town
),
latest AS (
  SELECT property_id, arg_max({'v': sale_amount, 's': 1 + CAST(sale_amount > q[1] AS INTEGER) + CAST(sale_amount > q[2] AS INTEGER) + CAST(sale_amount > q[3] AS INTEGER)},
                              (date_recorded, ingest_seq)) AS last
  FROM clean JOIN bounds USING (town) WHERE sale_amount > 0 GROUP BY property_id
),
placed AS (
  SELECT l.last, regexp_extract(location, '^POINT ?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', ['x', 'y']) AS place
  FROM latest l JOIN property_dim USING (property_id)
),
points AS (SELECT last, TRY_CAST(place.x AS DOUBLE) AS lon, TRY_CAST(place.y AS DOUBLE) AS lat FROM placed),
zooms AS (SELECT unnest(range(15)) AS zoom)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * 2 ** zoom) AS INTEGER) AS tile_x,
       CAST(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS tile_y,
       last.s AS segment, count(*) AS n_properties, avg(CAST(last.v AS DOUBLE)) AS avg_value
FROM points, zooms WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85.05
GROUP BY ALL
