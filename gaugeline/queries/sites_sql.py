"""DuckDB SQL for the expected results of the ``sites`` queries."""

from gaugeline.queries.inputs_sql import SCORED

_SCORED_WITH_SITE = f"""(
    FROM {SCORED} JOIN (
        SELECT instrument_id, min(site) AS site FROM instruments WHERE site IS NOT NULL GROUP BY 1
    ) USING (instrument_id))"""

SITE_ANOMALY_WAVES = f"""
    SELECT site, timestamp, count(robust_z) AS n_scored,
        count(*) FILTER (abs(robust_z) >= 3) AS n_flagged, max(abs(robust_z)) AS peak_abs_z,
        n_flagged >= 2 AND n_flagged >= n_scored / 2 AS site_wide
    FROM {_SCORED_WITH_SITE} GROUP BY 1, 2 HAVING n_flagged > 0"""

SITE_CORRELATIONS = f"""
    WITH placed AS {_SCORED_WITH_SITE}
    SELECT a.instrument_id AS instrument_a, b.instrument_id AS instrument_b, site, count(*) AS n_shared,
        CASE WHEN max(a.mean) - min(a.mean) > 1e-9 AND max(b.mean) - min(b.mean) > 1e-9
             THEN corr(a.mean, b.mean) END AS correlation
    FROM placed AS a JOIN placed AS b USING (site, timestamp)
    WHERE a.instrument_id < b.instrument_id GROUP BY 1, 2, 3 HAVING n_shared >= 3"""

CO_ANOMALY_GROUPS = f"""
    WITH RECURSIVE placed AS {_SCORED_WITH_SITE}, flagged AS (FROM placed WHERE abs(robust_z) >= 3), links AS (
        SELECT a.instrument_id, b.instrument_id AS partner
        FROM flagged AS a JOIN flagged AS b USING (site, timestamp)
        WHERE a.instrument_id != b.instrument_id GROUP BY 1, 2 HAVING count(*) >= 2
    ), reach AS (
        SELECT DISTINCT instrument_id, site, instrument_id AS reached FROM placed
        UNION
        SELECT reach.instrument_id, site, partner FROM reach JOIN links ON reached = links.instrument_id)
    SELECT instrument_id, site, min(reached) AS group_id, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.instrument_id = reach.instrument_id) AS n_links
    FROM reach GROUP BY 1, 2"""
