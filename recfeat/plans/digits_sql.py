"""DuckDB reference SQL for the ``recfeat.plans.digits`` queries that do not use a neural network."""

_IS_USABLE = "len(pixels) = 784 AND list_count(pixels) = 784"

DIGIT_SHAPE_REPORT = f"""
SELECT split, len(pixels)::INT AS pixel_count, count(*) AS image_count,
       count(*) FILTER (label BETWEEN 0 AND 9) AS labelled_count,
       count(*) FILTER ({_IS_USABLE} AND list_min(pixels) >= 0 AND list_max(pixels) <= 255) AS complete_count
FROM digit_images GROUP BY ALL
"""

DIGIT_ONE_HOT_EXAMPLES = f"""
SELECT image_id, split, list_transform(pixels, lambda pixel: pixel / 255) AS features,
       list_transform(range(10), lambda digit: if(digit = label, 1, 0)) AS target
FROM digit_images WHERE {_IS_USABLE}
"""

DIGIT_EXPORT_JOB = f"""
SELECT split, if(split = 'test', pixels, list_prepend(label, pixels)) AS fields
FROM digit_images WHERE {_IS_USABLE} AND (split = 'test' OR split IN ('train', 'validation') AND label IS NOT NULL)
"""
