"""How categories relate to place: frequencies, district tables, tiers, addresses and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.operators import counts
from crimelens.operators.stats import chi_square
from crimelens.plans import sql_parts as q
from crimelens.plans.tables import Tables, job


@job
def incident_scan(t: Tables) -> DataFrame:
    """The incident table with canonical names and types, every row as received."""
    return t.incidents


@job
def date_time_columns(t: Tables) -> DataFrame:
    """Raw date and time text of every row, unparsed."""
    return t.incidents.select("date_text", "time_text")


@job
def category_counts(t: Tables) -> DataFrame:
    """(category, n) most frequent first; the null group counts its category column, so n = 0."""
    return counts.frequency(t.incidents, ["category"]).orderBy(F.desc("n"), F.asc_nulls_last("category"))


@job
def top_categories(t: Tables, k: int = 10) -> DataFrame:
    """The k most frequent categories, ties by category ascending, null last."""
    return counts.top_k(counts.frequency(t.incidents, ["category"]),
                        [F.desc("n"), F.asc_nulls_last("category")], k)


@job
def resolution_counts(t: Tables) -> DataFrame:
    return counts.frequency(t.incidents, ["resolution"]).orderBy(F.desc("n"), F.asc_nulls_last("resolution"))


@job
def district_category_counts(t: Tables) -> DataFrame:
    """(district, category, n) counting the district column, most frequent first."""
    return (counts.frequency(t.incidents, ["district", "category"])
            .orderBy(F.desc("n"), F.asc_nulls_last("district"), F.asc_nulls_last("category")))


@job
def drug_by_district(t: Tables, label: str = "DRUG/NARCOTIC") -> DataFrame:
    """(category, district, n) for one category, counting the district column."""
    drugs = counts.only(t.incidents, "category", [label])
    return counts.frequency(drugs, ["category", "district"], counted="district")


@job
def district_crosstab(t: Tables, set_name: str = "CROSSTAB") -> DataFrame:
    """One row per non-null district with one count column per label of the wide-table set."""
    inc = t.incidents.where(F.col("district").isNotNull())
    return counts.crosstab(inc, "district", "category", t.crosstab(set_name))


@job
def district_crosstab_sql(t: Tables, view: str = "incidents_view", set_name: str = "CROSSTAB") -> DataFrame:
    """The district crosstab written in Spark SQL over a temporary view of the incidents.

    The view is replaced if it exists, so the job can be rerun; labels are passed as
    named SQL parameters, never pasted into the text.
    """
    spark = t.spark
    t.incidents.createOrReplaceTempView(view)
    labels = t.crosstab(set_name)
    counters = ", ".join(f"count_if(category = :label{i}) AS `{name}`" for i, (name, _) in enumerate(labels))
    args = {f"label{i}": label for i, (_, label) in enumerate(labels)}
    return spark.sql(f"SELECT {counters}, district FROM `{view}` WHERE district IS NOT NULL GROUP BY district",
                     args=args)


@job
def frequency_tiers(t: Tables, size: int = 10) -> DataFrame:
    return counts.frequency_tiers(t.incidents.select("category"), "category", size)


@job
def distinct_incidents_by_category(t: Tables) -> DataFrame:
    """(category, rows, offenses, incidents): raw rows against distinct records and incidents."""
    return t.incidents.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pd_id").alias("offenses"),
        F.count_distinct("incident_num").alias("incidents"),
    )


@job
def top_addresses(t: Tables, k: int = 5) -> DataFrame:
    """The k addresses with most rows in each district (null district a value)."""
    per = (t.incidents.where(F.col("address").isNotNull())
           .groupBy("district", "address").agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.ranked_within(per, ["district"], [F.desc("n"), F.asc("address")], k)
    return ranked.select("district", F.col("rank").cast("int"), "address", "n")


@job
def offense_pairs(t: Tables) -> DataFrame:
    """(category_a, category_b, incidents): incidents in which two different categories occur.

    Each incident's distinct labels are collected with `collect_set`, which deduplicates
    inside every task before the single shuffle on incident_num, so an incident sends at
    most one entry per distinct label whatever its number of rows; pairs are formed
    from that bounded label set.
    """
    sets = (t.incidents.where(F.col("category").isNotNull())
            .groupBy("incident_num").agg(F.array_sort(F.collect_set("category")).alias("cats")))
    n = F.size("cats")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.transform(
            F.filter(F.sequence(F.lit(0), n - 1), lambda j: j > i),
            lambda j: F.struct(F.col("cats")[i].alias("category_a"), F.col("cats")[j].alias("category_b")))))
    return (sets.where(n > 1).select(F.inline(pairs))
            .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("incidents")))


@job
def chi_square_district_category(t: Tables) -> DataFrame:
    inc = t.incidents.where(F.col("district").isNotNull() & F.col("category").isNotNull())
    return chi_square(inc, "district", "category")


INCIDENT_SCAN_SQL = "SELECT * FROM incidents"
DATE_TIME_COLUMNS_SQL = "SELECT date_text, time_text FROM incidents"
CATEGORY_COUNTS_SQL = "SELECT category, count(category) AS n FROM incidents GROUP BY category"
TOP_CATEGORIES_SQL = (
    "SELECT category, count(category) AS n FROM incidents GROUP BY category "
    "ORDER BY n DESC, category ASC NULLS LAST LIMIT 10"
)
RESOLUTION_COUNTS_SQL = "SELECT resolution, count(resolution) AS n FROM incidents GROUP BY resolution"
DISTRICT_CATEGORY_COUNTS_SQL = "SELECT district, category, count(district) AS n FROM incidents GROUP BY ALL"
DRUG_BY_DISTRICT_SQL = (
    "SELECT category, district, count(district) AS n FROM incidents "
    "WHERE category = 'DRUG/NARCOTIC' GROUP BY ALL"
)
DISTRICT_CROSSTAB_SQL = """
SELECT CAST(count_if(category = 'LARCENY/THEFT') AS BIGINT) AS theft,
       CAST(count_if(category = 'OTHER OFFENSES') AS BIGINT) AS other,
       CAST(count_if(category = 'NON-CRIMINAL') AS BIGINT) AS non_criminal,
       CAST(count_if(category = 'ASSAULT') AS BIGINT) AS assault,
       CAST(count_if(category = 'DRUG/NARCOTIC') AS BIGINT) AS drug,
       CAST(count_if(category = 'VANDALISM') AS BIGINT) AS vandalism,
       CAST(count_if(category = 'WARRANTS') AS BIGINT) AS warrants,
       CAST(count_if(category = 'BURGLARY') AS BIGINT) AS burglary,
       CAST(count_if(category = 'SUSPICIOUS OCC') AS BIGINT) AS suspicious,
       district
FROM incidents WHERE district IS NOT NULL GROUP BY district
"""
DISTRICT_CROSSTAB_SQL_SQL = DISTRICT_CROSSTAB_SQL
FREQUENCY_TIERS_SQL = """
SELECT category, n, CAST(rank AS INTEGER) AS rank, CAST((rank - 1) // 10 + 1 AS INTEGER) AS tier FROM (
  SELECT category, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, category) AS rank
  FROM incidents WHERE category IS NOT NULL GROUP BY category)
"""
DISTINCT_INCIDENTS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS rows, count(DISTINCT pd_id) AS offenses, count(DISTINCT incident_num) AS incidents
FROM incidents GROUP BY category
"""
TOP_ADDRESSES_SQL = """
SELECT district, CAST(rank AS INTEGER) AS rank, address, n FROM (
  SELECT district, address, count(*) AS n,
         row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, address) AS rank
  FROM incidents WHERE address IS NOT NULL GROUP BY district, address)
WHERE rank <= 5
"""
OFFENSE_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT incident_num, category FROM incidents WHERE category IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS incidents
FROM l a JOIN l b ON a.incident_num = b.incident_num AND a.category < b.category
GROUP BY ALL
"""
CHI_SQUARE_DISTRICT_CATEGORY_SQL = """
WITH o AS (SELECT district, category, count(*) AS o FROM incidents
           WHERE district IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
r AS (SELECT district, sum(o) AS r FROM o GROUP BY district),
c AS (SELECT category, sum(o) AS c FROM o GROUP BY category),
n AS (SELECT sum(o) AS n, (SELECT count(*) FROM r) AS d, (SELECT count(*) FROM c) AS k FROM o),
s AS (SELECT sum(o.o * o.o / (r.r * c.c)) AS s FROM o JOIN r USING (district) JOIN c USING (category))
SELECT CAST(coalesce(n.n, 0) AS BIGINT) AS n,
       CAST(CASE WHEN n.n IS NULL THEN 0 ELSE (n.d - 1) * (n.k - 1) END AS BIGINT) AS dof,
       CASE WHEN n.n IS NULL THEN 0.0 ELSE n.n * s.s - n.n END AS chi_square,
       CASE WHEN least(n.d - 1, n.k - 1) > 0
            THEN sqrt((n.n * s.s - n.n) / (n.n * least(n.d - 1, n.k - 1))) END AS cramers_v
FROM n, s
"""
