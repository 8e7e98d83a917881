"""DuckDB reference SQL for the sweep progress queries."""

from lexiloupe.queries.common_sql import GRID

_ENTRIES = """entries AS (
    SELECT run_id, e.key AS config, coalesce((e.value -> 'completed') = 'true', false) AS completed,
           if(json_type(e.value, 'output_file') = 'VARCHAR', e.value ->> 'output_file', NULL)
               AS output_file
    FROM (SELECT run_id, if(json_valid(status_json) AND regexp_matches(status_json, '^\\s*[{]'),
                            status_json, '{}') AS status FROM sweep_runs), json_each(status) e
    QUALIFY row_number() OVER (PARTITION BY run_id, e.key ORDER BY e.id DESC) = 1)"""

_PROGRESS = f"""{_ENTRIES}, {GRID},
progress AS (
    SELECT run_id, grid.*, coalesce(completed, false) AS done
    FROM (SELECT run_id, unnest(range(1, 25)) AS position FROM sweep_runs)
    JOIN grid USING (position) LEFT JOIN entries USING (run_id, config))"""

COMPLETED_CONFIGS = f"""WITH {_ENTRIES}
SELECT run_id, config, output_file FROM entries WHERE completed"""

PENDING_CONFIGS = (
    f"WITH {_PROGRESS} SELECT * EXCLUDE (done) FROM progress WHERE NOT done"
)

SWEEP_SUMMARY = f"""WITH {_PROGRESS}
SELECT run_id, count(*)::INT AS n_total, count_if(done)::INT AS n_done,
       count_if(NOT done)::INT AS n_pending, round(100 * count_if(done) / 24, 1) AS percent_done,
       string_agg(if(done, '1', '0'), '' ORDER BY position) AS flags
FROM progress GROUP BY run_id"""

STAGE_STATUS = """WITH named AS (
    SELECT DISTINCT run_id, file_name[:21] AS config, file_name[23:-5] AS step,
           ['step01_loaded', 'step02_lowercased', 'step03_no_stopwords', 'step04_lemmatized',
            'step05_tfidf', 'step06_normalized', 'FINAL'] AS all_steps
    FROM stage_files
    WHERE regexp_full_match(file_name, 'config_L[0-9]_S[0-9]_LEM[0-9]_NG[0-9]_.*[.]pkl')),
placed AS (SELECT *, list_position(all_steps, step) AS place FROM named)
SELECT run_id, config, count(*)::INT AS n_steps, string_agg(step, ',' ORDER BY place) AS steps,
       all_steps[max(place) + 1] AS next_step
FROM placed WHERE place > 0 GROUP BY run_id, config, all_steps"""

MANIFEST_OUTPUT_AUDIT = f"""WITH {_ENTRIES},
complete AS (SELECT run_id, config FROM entries WHERE completed),
finals AS (
    SELECT run_id, file_name[:-11] AS config, size_bytes
    FROM stage_files WHERE ends_with(file_name, '_FINAL.pkl'))
SELECT DISTINCT * FROM (
    SELECT *, 'missing_output' AS problem FROM complete ANTI JOIN finals USING (run_id, config)
    UNION ALL
    SELECT run_id, config, 'empty_output' FROM complete JOIN finals USING (run_id, config)
    GROUP BY run_id, config HAVING count(*) = count(*) FILTER (size_bytes = 0)
    UNION ALL
    SELECT run_id, config, 'unrecorded_output'
    FROM finals ANTI JOIN complete USING (run_id, config))
WHERE starts_with(config, 'config_')"""

MANIFEST_UPSERT = f"""WITH {_ENTRIES},
notices AS (
    SELECT run_id, config, output_file AS noticed FROM config_completions
    QUALIFY row_number() OVER (
        PARTITION BY run_id, config ORDER BY finished_at DESC NULLS LAST, output_file DESC) = 1)
SELECT run_id, config, noticed IS NOT NULL OR e.completed AS completed,
       coalesce(noticed, e.output_file) AS output_file,
       CASE WHEN noticed IS NULL THEN 'kept' WHEN e.completed IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM entries e FULL JOIN notices USING (run_id, config)"""
