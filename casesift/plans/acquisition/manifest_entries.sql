SELECT manifest_name, entry_index, entry ->> 'display_name' AS display_name, entry ->> 'file' AS url,
       CASE WHEN regexp_full_match(entry ->> 'size_mb', '[ 0-9.eE+-]+')
            THEN try_cast(entry ->> 'size_mb' AS DOUBLE) END AS size_mb,
       coalesce(regexp_matches(entry ->> 'display_name', '201[6-9]|202[0-5]'), false) AS selected
FROM (
    SELECT manifest_name, (generate_subscripts(entries, 1) - 1)::INT AS entry_index, unnest(entries) AS entry
    FROM (
        SELECT manifest_name,
               CASE WHEN json_valid(body) THEN json_extract(body, '$.results.drug.event.partitions[*]') END AS entries
        FROM manifests
    )
)
