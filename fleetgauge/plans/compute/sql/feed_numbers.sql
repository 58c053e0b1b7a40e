-- Every text in the feed's metrics that is a number, with its value and that many bytes in GiB.
-- printf rounds the exact value, ties to even.
WITH texts AS (
    SELECT unnest([mem_capacity_allocable_c, stg_capacity_allocable_c, vcpu_density]) AS text FROM capacity_feed
    UNION
    SELECT unnest([mem_capacity_allocable_c, stg_capacity_allocable_c, vcpu_density]) FROM capacity_history
)
SELECT text, TRY_CAST(text AS DOUBLE) AS number, printf('%.2f', number / 1024 ** 3)::DOUBLE AS gb
FROM texts
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(number)
