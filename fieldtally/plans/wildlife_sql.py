"""DuckDB SQL equivalents of the taxonomic and spatial plans in `wildlife`."""

from fieldtally.plans.inputs_sql import OBSERVER_COUNTS, TIME_SPAN
from fieldtally.schemas import RANK_COLUMNS

_DISTINCT_OBSERVER_COUNT = "count(DISTINCT user_login) AS observers"

TAXON_CHECKLIST = f"""
SELECT taxon_id,
    first(taxon_name ORDER BY updated_at DESC NULLS LAST, inat_obs_id DESC)
        FILTER (taxon_name IS NOT NULL) AS taxon_name,
    count(*) AS obs_count, count(*) FILTER (quality_grade = 'research') AS research_count,
    {_DISTINCT_OBSERVER_COUNT}, {TIME_SPAN}
FROM observations WHERE taxon_id IS NOT NULL GROUP BY taxon_id
"""

_RANKS_TO_DEPTH = ", ".join(
    f"if(depth > {index}, {column}, NULL) AS {column}"
    for index, column in enumerate(RANK_COLUMNS)
)

TAXONOMY_ROLLUP = f"""
SELECT depth::INT AS depth, {_RANKS_TO_DEPTH}, {OBSERVER_COUNTS}, {_DISTINCT_OBSERVER_COUNT}
FROM observations, range(7) depths (depth) GROUP BY ALL
"""

TAXON_ACCUMULATION = """
WITH days AS (
    SELECT trip_key, start_date, start_date + unnest(range(end_date - start_date + 1))::INT AS day
    FROM trip_windows
), seen AS (
    SELECT observed_at::DATE AS seen_on, taxon_id FROM observations
)
SELECT trip_key, day, count(*) FILTER (seen_on = day) AS obs_count,
    count(DISTINCT taxon_id) - count(DISTINCT taxon_id) FILTER (seen_on < day) AS new_taxa,
    count(DISTINCT taxon_id) AS cumulative_taxa
FROM days LEFT JOIN seen ON seen_on BETWEEN start_date AND day GROUP BY trip_key, day
"""

TAXON_COOCCURRENCE = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY taxon_id) AS lists FROM (
        SELECT DISTINCT user_login, observed_at::DATE AS day, taxon_id FROM observations
        WHERE user_login IS NOT NULL AND observed_at IS NOT NULL AND taxon_id IS NOT NULL
    )
), pairs AS (
    SELECT a.taxon_id AS taxon_a, b.taxon_id AS taxon_b, count(*) AS shared_lists,
        a.lists AS lists_a, b.lists AS lists_b
    FROM entries a JOIN entries b USING (user_login, day) WHERE a.taxon_id < b.taxon_id GROUP BY ALL
)
SELECT pairs.*, shared_lists * n / (lists_a * lists_b) AS lift
FROM pairs, (SELECT count(DISTINCT (user_login, day)) AS n FROM entries)
WHERE shared_lists >= 2 AND shared_lists >= n / 2000
"""

LEAF_TAXA_BOARD = """
WITH RECURSIVE lineages AS (
    SELECT DISTINCT [
        id::BIGINT FOR id IN list_append(doc ->> '$.taxon.ancestors[*].id', doc ->> '$.taxon.id')
        IF id IS NOT NULL
    ] AS ids
    FROM (SELECT CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS doc FROM observations)
), links AS (
    SELECT DISTINCT unnest(ids[:-2]) AS parent, unnest(ids[2:]) AS child FROM lineages
), above AS (
    SELECT parent AS high, child AS low FROM links
    UNION SELECT high, child FROM above JOIN links ON low = parent
), lists AS (
    SELECT DISTINCT user_login, taxon_id FROM observations
    WHERE user_login IS NOT NULL AND taxon_id IS NOT NULL
), implied AS (
    SELECT DISTINCT user_login, high AS taxon_id, true AS is_implied
    FROM lists JOIN above ON taxon_id = low WHERE high <> low
)
SELECT user_login, count(*) AS distinct_taxa, count(*) - count(is_implied) AS leaf_taxa
FROM lists LEFT JOIN implied USING (user_login, taxon_id) GROUP BY user_login
"""

OBSERVATION_FIELD_VALUES = f"""
SELECT lower(trim(element ->> '$.name', ' ')) AS field_name,
    lower(trim(element ->> '$.value', ' ')) AS field_value,
    count(*) AS uses, count(DISTINCT inat_obs_id) AS obs_count, {_DISTINCT_OBSERVER_COUNT}
FROM (
    SELECT inat_obs_id, user_login,
        unnest(CASE WHEN json_valid(ofvs) THEN json_extract(ofvs, '$[*]') END) AS element
    FROM observations
)
WHERE field_name IS NOT NULL GROUP BY ALL
"""

_GRIDDED_OBSERVATIONS = """(
    SELECT *, floor(latitude * 128)::INT AS cell_row, floor(longitude * 128)::INT AS cell_col
    FROM observations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)"""

GRID_RICHNESS = f"""
SELECT cell_row, cell_col, {OBSERVER_COUNTS}, {_DISTINCT_OBSERVER_COUNT},
    first(taxon_id ORDER BY taxon_rows DESC, taxon_id) FILTER (taxon_id IS NOT NULL) AS top_taxon_id
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_row, cell_col, taxon_id) AS taxon_rows
    FROM {_GRIDDED_OBSERVATIONS}
)
GROUP BY cell_row, cell_col
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE cells AS (
    SELECT cell_row, cell_col, count(*) AS obs_count FROM {_GRIDDED_OBSERVATIONS} GROUP BY ALL
), dense AS (
    SELECT *, [cell_row, cell_col] AS cell FROM cells
    WHERE obs_count >= (SELECT 2 * avg(obs_count) FROM cells)
), touches AS (
    SELECT a.cell AS here, b.cell AS there FROM dense a JOIN dense b
    ON a.cell_row BETWEEN b.cell_row - 1 AND b.cell_row + 1 AND abs(a.cell_col - b.cell_col) <= 1
), reached AS (
    SELECT cell AS origin, cell FROM dense
    UNION SELECT origin, there FROM reached JOIN touches ON cell = here
)
SELECT a.cell_row, a.cell_col, a.obs_count, min(b.cell)[1] AS region_row,
    min(b.cell)[2] AS region_col, count(*) AS region_cells, sum(b.obs_count)::BIGINT AS region_obs
FROM reached JOIN dense a ON a.cell = origin JOIN dense b ON b.cell = reached.cell
GROUP BY a.cell_row, a.cell_col, a.obs_count
"""
