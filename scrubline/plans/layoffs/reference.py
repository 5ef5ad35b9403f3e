"""Reference SQL (DuckDB) for the layoff cleaning steps, audits and reports.

One chain of common table expressions restates every cleaning step; each query
selects from the step it reads.  Text equality ignoring case and accents is
written as equality of ``lower(strip_accents(...))`` (with ``ø`` mapped to
``o``, which ``strip_accents`` keeps), binary order is DuckDB's default.
"""

from __future__ import annotations


def fold(x: str) -> str:
    """SQL expression folding ``x`` for comparison ignoring case and accents."""
    return f"lower(strip_accents(replace(replace({x}, 'ø', 'o'), 'Ø', 'O')))"


def int_text(x: str) -> str:
    """SQL: number text to INT, trimmed, rounded half away from zero; else NULL."""
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN "
        f"TRY_CAST(round(TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]*([.][0-9]{{0,1}})?', 0) AS DECIMAL(38,1)), 0) AS INTEGER) END"
    )


def fraction_text(x: str) -> str:
    """SQL: number text to DECIMAL(5,4), trimmed, rounded half away from zero; else NULL."""
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN "
        f"TRY_CAST(round(TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]*([.][0-9]{{0,5}})?', 0) AS DECIMAL(38,5)), 4) AS DECIMAL(5,4)) END"
    )


def mdy_date(x: str) -> str:
    """SQL: month/day/four-digit-year text to DATE; else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"


COLS = "company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions"


def _rule_value(target: str, row: str, kinds: str = "") -> str:
    def subject(r: str) -> str:
        return f"CASE {r}.match_column WHEN 'location' THEN {row}.location WHEN 'company' THEN {row}.company WHEN 'industry' THEN {row}.industry END"

    test = (
        f"CASE r.match_kind WHEN 'prefix' THEN starts_with({fold(subject('r'))}, {fold('r.match_value')}) "
        f"WHEN 'suffix' THEN ends_with({fold(subject('r'))}, {fold('r.match_value')}) "
        f"WHEN 'equals' THEN {fold(subject('r'))} = {fold('r.match_value')} END"
    )
    return (
        f"(SELECT r.new_value FROM recode_rules r WHERE r.target_column = '{target}' {kinds} AND coalesce({test}, false) "
        f"ORDER BY r.priority, r.rule_id LIMIT 1)"
    )


CHAIN = f"""
WITH
feed_count_retype AS (
  SELECT date_added, source, company, country, location, industry, stage,
         {int_text('total_laid_off')} AS total_laid_off,
         percentage_laid_off, date, funds_raised_millions, notes
  FROM layoff_feed_b),
feed_align_schema AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
         {int_text('funds_raised_millions')} AS funds_raised_millions
  FROM feed_count_retype),
merged_all AS (
  SELECT {COLS} FROM layoff_feed_a
  UNION ALL
  SELECT {COLS} FROM feed_align_schema),
feed_merge_distinct AS (
  SELECT {COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {fold('company')}, {fold('location')}, {fold('industry')}, total_laid_off,
                   {fold('percentage_laid_off')}, {fold('date')}, {fold('stage')}, {fold('country')}, funds_raised_millions
      ORDER BY company NULLS FIRST, location NULLS FIRST, industry NULLS FIRST, total_laid_off NULLS FIRST,
               percentage_laid_off NULLS FIRST, date NULLS FIRST, stage NULLS FIRST, country NULLS FIRST,
               funds_raised_millions NULLS FIRST) AS rn
    FROM merged_all) WHERE rn = 1),
layoff_parse_values AS (
  SELECT company, replace(location, ', Non-U.S.', '') AS location, industry, total_laid_off,
         {fraction_text('percentage_laid_off')} AS percentage_laid_off,
         {mdy_date('date')} AS date, stage, country, funds_raised_millions
  FROM feed_merge_distinct),
layoff_dedupe_first AS (
  SELECT {COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {fold('company')}, {fold('location')}, {fold('industry')}, total_laid_off,
                   percentage_laid_off, date, {fold('stage')}, {fold('country')}
      ORDER BY funds_raised_millions DESC NULLS LAST, company NULLS FIRST, location NULLS FIRST,
               industry NULLS FIRST, stage NULLS FIRST, country NULLS FIRST) AS rn
    FROM layoff_parse_values) WHERE rn = 1),
std_rules AS (
  SELECT d.*, {_rule_value('industry', 'd', "AND r.match_column = 'industry' AND r.match_kind = 'prefix'")} AS new_industry
  FROM (SELECT trim(company, ' ') AS company, location, industry, total_laid_off, percentage_laid_off, date, stage,
               country, funds_raised_millions FROM layoff_dedupe_first) d),
layoff_standardize_text AS (
  SELECT company, location, nullif(coalesce(new_industry, industry), '') AS industry, total_laid_off,
         percentage_laid_off, date, nullif(stage, '') AS stage, country, funds_raised_millions
  FROM std_rules),
industry_fill_by_company AS (
  SELECT company, location,
         CASE WHEN industry IS NULL AND company IS NOT NULL
              THEN max(industry) OVER (PARTITION BY {fold('company')}) ELSE industry END AS industry,
         total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
  FROM layoff_standardize_text),
loc_rules AS (
  SELECT d.*, {_rule_value('location', 'd')} AS new_location FROM industry_fill_by_company d),
overrides AS (
  SELECT {fold('company')} AS k,
         max(CASE WHEN column_name = 'country' THEN new_value END) AS o_country,
         max(CASE WHEN column_name = 'date' THEN CAST(try_strptime(new_value, '%Y-%m-%d') AS DATE) END) AS o_date,
         max(CASE WHEN column_name = 'stage' THEN new_value END) AS o_stage
  FROM entity_overrides WHERE company IS NOT NULL GROUP BY 1),
location_country_fixes AS (
  SELECT l.company, coalesce(l.new_location, l.location) AS location, l.industry, l.total_laid_off,
         l.percentage_laid_off, coalesce(o.o_date, l.date) AS date, coalesce(o.o_stage, l.stage) AS stage,
         coalesce(o.o_country, CASE WHEN starts_with({fold('l.country')}, 'united states') THEN rtrim(l.country, '.') ELSE l.country END) AS country,
         l.funds_raised_millions
  FROM loc_rules l LEFT JOIN overrides o ON {fold('l.company')} = o.k),
measures_fill_by_peers AS (
  SELECT company, location, industry,
         CASE WHEN total_laid_off IS NULL AND company IS NOT NULL AND date IS NOT NULL
              THEN max(total_laid_off) OVER (PARTITION BY {fold('company')}, date) ELSE total_laid_off END AS total_laid_off,
         CASE WHEN percentage_laid_off IS NULL AND company IS NOT NULL AND date IS NOT NULL
              THEN max(percentage_laid_off) OVER (PARTITION BY {fold('company')}, date) ELSE percentage_laid_off END AS percentage_laid_off,
         date, stage, country, funds_raised_millions
  FROM location_country_fixes),
drop_measureless AS (
  SELECT * FROM measures_fill_by_peers WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL),
stage_fill_and_default AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date,
         coalesce(CASE WHEN stage IS NULL AND company IS NOT NULL AND date IS NOT NULL
                       THEN max(stage) OVER (PARTITION BY {fold('company')}, date) ELSE stage END, 'unknown') AS stage,
         country, funds_raised_millions
  FROM drop_measureless),
layoff_dedupe_final AS (
  SELECT {COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {fold('company')}, {fold('location')}, {fold('industry')}, date, {fold('country')}, total_laid_off
      ORDER BY percentage_laid_off DESC NULLS LAST, funds_raised_millions DESC NULLS LAST, stage NULLS FIRST,
               company NULLS FIRST, location NULLS FIRST, industry NULLS FIRST, country NULLS FIRST) AS rn
    FROM stage_fill_and_default) WHERE rn = 1),
funds_fill_final AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
         CASE WHEN funds_raised_millions IS NULL AND company IS NOT NULL AND date IS NOT NULL
              THEN max(funds_raised_millions) OVER (PARTITION BY {fold('company')}, date) ELSE funds_raised_millions END
           AS funds_raised_millions
  FROM layoff_dedupe_final),
final AS (SELECT * FROM funds_fill_final)
"""

STEP_QUERIES = {
    name: f"SELECT * FROM {name}"
    for name in [
        "feed_count_retype",
        "feed_align_schema",
        "feed_merge_distinct",
        "layoff_parse_values",
        "layoff_dedupe_first",
        "layoff_standardize_text",
        "industry_fill_by_company",
        "location_country_fixes",
        "measures_fill_by_peers",
        "drop_measureless",
        "stage_fill_and_default",
        "layoff_dedupe_final",
        "funds_fill_final",
    ]
}


def _group_total(cols: list[str]) -> str:
    labels = ", ".join(f"min(min({c})) OVER (PARTITION BY {fold(c)}) AS {c}" for c in cols)
    keys = ", ".join(fold(c) for c in cols)
    return f"SELECT {labels}, CAST(sum(total_laid_off) AS BIGINT) AS total_letgo FROM final GROUP BY {keys}"


COMPANY_YEAR = (
    f"SELECT min(min(company)) OVER (PARTITION BY {fold('company')}) AS company, CAST(year(date) AS INTEGER) AS years, CAST(sum(total_laid_off) AS BIGINT) AS total_letgo "
    f"FROM final GROUP BY {fold('company')}, year(date)"
)

QUERIES = {
    **STEP_QUERIES,
    "layoff_clean": "SELECT * FROM final",
    "layoff_duplicates_preview": f"""SELECT {COLS}, CAST(rn AS INTEGER) AS row_num FROM (
        SELECT *, row_number() OVER (
          PARTITION BY {fold('company')}, {fold('location')}, {fold('industry')}, total_laid_off,
                       percentage_laid_off, date, {fold('stage')}, {fold('country')}
          ORDER BY funds_raised_millions DESC NULLS LAST, company NULLS FIRST, location NULLS FIRST,
                   industry NULLS FIRST, stage NULLS FIRST, country NULLS FIRST) AS rn
        FROM layoff_parse_values) WHERE rn > 1""",
    "missing_values_audit": "SELECT * FROM layoff_dedupe_first WHERE industry IS NULL OR industry = ''",
    "preview_change": "SELECT company, trim(company, ' ') AS trimmed_company FROM layoff_dedupe_first",
    "collated_company_match": f"SELECT * FROM final WHERE {fold('company')} = {fold(chr(39) + 'Brightwell Freight' + chr(39))}",
    "company_surrogate_ids": f"""SELECT CAST(row_number() OVER (ORDER BY company) AS BIGINT) AS company_id, company FROM (
        SELECT min(company) AS company FROM final WHERE company IS NOT NULL GROUP BY {fold('company')})""",
    "final_completeness_profile": """SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(company) AS BIGINT) AS companies,
        CAST(count(stage) AS BIGINT) AS non_null_stages, CAST(count(location) AS BIGINT) AS locations,
        min(date) AS min_date, max(date) AS max_date, CAST(count(total_laid_off) AS BIGINT) AS non_null_layoffs,
        CAST(count(funds_raised_millions) AS BIGINT) AS non_null_funds FROM final""",
    "report_peaks": "SELECT max(total_laid_off) AS max_total_laid_off, max(percentage_laid_off) AS max_percentage_laid_off FROM final",
    "report_date_range": "SELECT min(date) AS min_date, max(date) AS max_date FROM final",
    "report_total_by_industry": _group_total(["industry"]),
    "report_total_by_country_industry": _group_total(["country", "industry"]),
    "report_total_by_stage": _group_total(["stage"]),
    "report_avg_fraction_by_stage": f"""SELECT min(stage) AS stage,
        CAST(round(CAST(sum(percentage_laid_off) AS DECIMAL(38,4)) / count(percentage_laid_off), 2) AS DECIMAL(6,2)) AS percent_letgo
        FROM final GROUP BY {fold('stage')}""",
    "report_monthly_total": """SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs
        FROM final WHERE date IS NOT NULL GROUP BY 1""",
    "report_cumulative_monthly": """SELECT month, CAST(sum(total_layoffs) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_mom
        FROM (SELECT strftime(date, '%Y-%m') AS month, sum(total_laid_off) AS total_layoffs FROM final WHERE date IS NOT NULL GROUP BY 1)""",
    "report_company_year_total": COMPANY_YEAR,
    "report_top_companies_per_year": f"""SELECT company, industry, years, total_letgo, ranking FROM (
        SELECT min(min(company)) OVER (PARTITION BY {fold('company')}) AS company, min(industry) AS industry, CAST(year(date) AS INTEGER) AS years,
               CAST(sum(total_laid_off) AS BIGINT) AS total_letgo,
               CAST(dense_rank() OVER (PARTITION BY year(date) ORDER BY sum(total_laid_off) DESC NULLS LAST) AS INTEGER) AS ranking
        FROM final GROUP BY {fold('company')}, year(date)) WHERE years IS NOT NULL AND ranking <= 5""",
}
QUERIES["clean_and_report"] = QUERIES["report_top_companies_per_year"]
QUERIES["shared_column_list"] = """SELECT string_agg(a.column_name, ',' ORDER BY a.column_index) AS column_list
    FROM duckdb_columns() a WHERE a.table_name = 'layoff_feed_a'
      AND lower(a.column_name) IN (SELECT lower(b.column_name) FROM duckdb_columns() b WHERE b.table_name = 'layoff_feed_b')"""
QUERIES["clustered_layout"] = "SELECT * FROM final"
QUERIES["final_table_upsert"] = "SELECT * FROM final"
QUERIES["publish_validated_version"] = "SELECT * FROM layoff_parse_values"
QUERIES["feed_b_stream_load"] = "SELECT * FROM feed_align_schema"
QUERIES["clustered_company_lookup"] = QUERIES["collated_company_match"]
QUERIES["feed_stage_copy"] = """SELECT 'a' AS feed, CAST(count(*) AS BIGINT) AS rows,
        (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'layoff_feed_a') AS columns
    FROM layoff_feed_a
    UNION ALL
    SELECT 'b', count(*), (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'layoff_feed_b')
    FROM layoff_feed_b"""
QUERIES["layoff_parse_quarantine"] = f"""SELECT company, replace(location, ', Non-U.S.', '') AS location, industry, total_laid_off,
        {fraction_text('percentage_laid_off')} AS percentage_laid_off, {mdy_date('date')} AS date, stage, country,
        funds_raised_millions, percentage_laid_off AS raw_percentage_laid_off, date AS raw_date
    FROM feed_merge_distinct
    WHERE (percentage_laid_off IS NOT NULL AND trim(percentage_laid_off, ' ') <> '' AND {fraction_text('percentage_laid_off')} IS NULL)
       OR (date IS NOT NULL AND {mdy_date('date')} IS NULL)"""
QUERIES["feed_count_retype_errors"] = f"""SELECT date_added, source, company, country, location, industry, stage,
        {int_text('total_laid_off')} AS total_laid_off, percentage_laid_off, date, funds_raised_millions, notes,
        total_laid_off AS raw_total_laid_off
    FROM layoff_feed_b
    WHERE total_laid_off IS NOT NULL AND trim(total_laid_off, ' ') <> '' AND {int_text('total_laid_off')} IS NULL"""

# Corrections with typed values, the columns that can't be read, and for each event the one that counts.
_CORRECTIONS = f""", typed AS (
    SELECT correction_id, entered_at, withdrawn, trim(company, ' ') AS company, location, {mdy_date('date')} AS date,
        {int_text('total_laid_off')} AS total_laid_off, {fraction_text('percentage_laid_off')} AS percentage_laid_off,
        total_laid_off AS raw_count, percentage_laid_off AS raw_fraction
    FROM layoff_corrections),
entered AS (
    SELECT *, nullif(concat_ws(',', CASE WHEN company IS NULL THEN 'company' END, CASE WHEN location IS NULL THEN 'location' END,
        CASE WHEN date IS NULL THEN 'date' END,
        CASE WHEN coalesce(trim(raw_count, ' '), '') <> '' AND total_laid_off IS NULL THEN 'total_laid_off' END,
        CASE WHEN coalesce(trim(raw_fraction, ' '), '') <> '' AND percentage_laid_off IS NULL THEN 'percentage_laid_off' END), '') AS unreadable
    FROM typed),
deciding AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {fold('company')}, {fold('location')}, date ORDER BY entered_at DESC, correction_id DESC) AS place
        FROM entered WHERE unreadable IS NULL) WHERE place = 1)
"""
_SAME_EVENT = f"{fold('f.company')} = {fold('d.company')} AND {fold('f.location')} = {fold('d.location')} AND f.date = d.date"
QUERIES["apply_layoff_corrections"] = f"""{_CORRECTIONS} SELECT f.company, f.location, f.industry,
        coalesce(d.total_laid_off, f.total_laid_off) AS total_laid_off, coalesce(d.percentage_laid_off, f.percentage_laid_off) AS percentage_laid_off,
        f.date, f.stage, f.country, f.funds_raised_millions
    FROM final f LEFT JOIN deciding d ON {_SAME_EVENT} WHERE NOT coalesce(d.withdrawn, false)"""
QUERIES["correction_receipts"] = f"""{_CORRECTIONS}, hits AS (
        SELECT d.correction_id, {fold('d.company')} AS c, {fold('d.location')} AS l, d.date, count(*) AS n
        FROM final f JOIN deciding d ON {_SAME_EVENT} GROUP BY ALL)
    SELECT e.correction_id,
        CASE WHEN e.unreadable IS NOT NULL THEN 'unreadable' WHEN h.n IS NULL THEN 'unmatched'
             WHEN h.correction_id <> e.correction_id THEN 'superseded' ELSE 'applied' END AS outcome,
        e.unreadable, CASE WHEN e.unreadable IS NULL AND h.correction_id = e.correction_id THEN h.n ELSE 0 END AS rows_changed
    FROM entered e LEFT JOIN hits h ON {fold('e.company')} = h.c AND {fold('e.location')} = h.l AND e.date = h.date"""
QUERIES["live_monthly_totals"] = f""", reports AS (
        SELECT {fold("trim(company, ' ')")} AS c, {fold("replace(location, ', Non-U.S.', '')")} AS l, {mdy_date('date')} AS d,
            {int_text('total_laid_off')} AS n, date_added
        FROM layoff_feed_b),
    events AS (
        SELECT c, l, d, first(n ORDER BY date_added DESC, n DESC) FILTER (WHERE n IS NOT NULL) AS n
        FROM reports WHERE c IS NOT NULL AND l IS NOT NULL AND d IS NOT NULL GROUP BY ALL)
    SELECT strftime(d, '%Y-%m') AS month, count(*) AS events, CAST(sum(n) AS BIGINT) AS total_letgo FROM events GROUP BY 1"""
_PLAIN = "strip_accents(lower(trim(company, ' ')))"
QUERIES["company_spelling_rules"] = f""", known AS (
        SELECT {_PLAIN} AS name, min(trim(company, ' ')) AS spelling FROM final WHERE company IS NOT NULL GROUP BY 1),
    entered AS (
        SELECT {_PLAIN} AS name, min(trim(company, ' ')) AS spelling, count(*) AS uses FROM layoff_corrections
        WHERE company IS NOT NULL AND {_PLAIN} NOT IN (SELECT name FROM known) GROUP BY 1),
    meant AS (
        SELECT e.spelling AS match_value, min(k.spelling) AS new_value, e.uses
        FROM entered e JOIN known k ON abs(length(e.name) - length(k.name)) <= 1 AND damerau_levenshtein(e.name, k.name) = 1
        GROUP BY e.name, e.spelling, e.uses HAVING count(*) = 1)
    SELECT (SELECT max(rule_id) FROM recode_rules) + row_number() OVER (ORDER BY match_value) AS rule_id,
        (SELECT max(priority) FROM recode_rules) + 1 AS priority, 'company' AS target_column, 'company' AS match_column,
        'equals' AS match_kind, match_value, new_value, uses FROM meant"""


def reference_sql() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    return {name: CHAIN + select for name, select in QUERIES.items()}
