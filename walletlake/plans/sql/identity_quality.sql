-- Gibberish names, implausible birth dates and missing fields per user.
WITH u AS (SELECT *, trim(first_name) AS fn, trim(last_name) AS ln FROM users WHERE is_internal = false)
SELECT id AS user_id,
  COALESCE(fn IS NULL OR ln IS NULL OR fn = '' OR ln = ''
    OR NOT regexp_matches(fn, '[aeiouyAEIOUY]') OR NOT regexp_matches(ln, '[aeiouyAEIOUY]')
    OR regexp_matches(fn, '[^\p{L} ''\-]') OR regexp_matches(ln, '[^\p{L} ''\-]')
    OR lower(fn) = lower(ln), true) AS is_gibberish_name,
  COALESCE(birth_date < DATE '1920-01-01' OR birth_date > DATE '2006-07-01', false) AS is_implausible_birth_date,
  CAST((tag IS NULL)::INT + (primary_currency IS NULL)::INT + (birth_date IS NULL)::INT AS INTEGER) AS n_missing
FROM u
