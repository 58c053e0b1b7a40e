SELECT *, TRY_CAST(floor(headroom) AS BIGINT) AS extra_hosts FROM memory_headroom
