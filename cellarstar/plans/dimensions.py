"""Dimensions of the star schema: product, customer, employee, geography and branch.

Each dimension is one row per natural key with a dense, deterministic
surrogate key (see :mod:`cellarstar.operators.keys`).  When a natural key
has several differing source rows, the winner is picked by one aggregation of
a struct ordered the way the rule says (``min`` of a struct), so the choice is
deterministic and needs no window over the whole feed.

Rules that the sources do not define (product category, container type, the
age band) are parameters with documented defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarstar.functions.measures import capacity_ml
from cellarstar.functions.parsing import collation_key, region_name, try_date, try_integer
from cellarstar.operators.keys import assign_surrogate_keys

UNKNOWN = "N/A"
UNKNOWN_KEY = -1
# The employee id that historical sales use for sales with no known seller.
UNKNOWN_EMPLOYEE_ID = "536871149"
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Product category: first keyword (whole word, any case) found in the description.
DEFAULT_CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("energy drink", "Energy Drink"),
    ("water", "Water"),
    ("juice", "Juice"),
    ("iced tea", "Iced Tea"),
    ("ginger ale", "Soft Drink"),
    ("cola", "Soft Drink"),
    ("soda", "Soft Drink"),
    ("tonic", "Soft Drink"),
    ("root", "Soft Drink"),
    ("cider", "Cider"),
    ("stout", "Beer"),
    ("lager", "Beer"),
    ("ale", "Beer"),
    ("beer", "Beer"),
)

# Age bands as (lowest age, label), ascending; ages below the first bound take the first label.
DEFAULT_AGE_BANDS: tuple[tuple[int, str], ...] = ((0, "<30"), (30, "30-39"), (40, "40-49"), (50, "50-59"), (60, "60+"))

# Branch dimension rows: key, branch id, branch type.
BRANCH_ROWS = ((-1, -1, "N/A"), (1, 1, "Retail"), (2, 2, "Wholesale"))


def _nulls_last(col: str) -> list[Column]:
    """Struct fields that order a text column ascending with NULL last."""
    return [F.col(col).isNull().alias(f"{col}_null"), F.col(col).alias(col)]


def _word(text: Column, word: str) -> Column:
    return F.lower(text).rlike(r"(^|[^a-z0-9])" + word.lower().replace(" ", r"\s+") + r"($|[^a-z0-9])")


def category_expr(description: Column, rules: Sequence[tuple[str, str]] = DEFAULT_CATEGORY_RULES) -> Column:
    """Category of the first keyword found in the description, else ``'N/A'``."""
    out = None
    for word, category in rules:
        hit = _word(description, word)
        out = F.when(hit, F.lit(category)) if out is None else out.when(hit, F.lit(category))
    return F.lit(UNKNOWN) if out is None else out.otherwise(F.lit(UNKNOWN))


def container_expr(presentation: Column, capacity: Column) -> Column:
    """``Can`` when the presentation ends in CAN, ``Bottle`` when its capacity is known, else ``N/A``."""
    p = F.upper(F.trim(presentation))
    return F.when(p.endswith("CAN"), F.lit("Can")).when(capacity > 0, F.lit("Bottle")).otherwise(F.lit(UNKNOWN))


def age_band_expr(age: Column, bands: Sequence[tuple[int, str]] = DEFAULT_AGE_BANDS) -> Column:
    """Label of the highest band whose lower bound the age reaches; ``N/A`` without an age."""
    out = F.when(age.isNull(), F.lit(UNKNOWN))
    for low, label in reversed(list(bands)):
        out = out.when(age >= low, F.lit(label))
    return out.otherwise(F.lit(bands[0][1]))


def completed_years(since: Column, as_of: dt.date) -> Column:
    """Whole years from ``since`` to ``as_of``; NULL when ``since`` is NULL."""
    a = F.lit(as_of)
    not_reached = (F.month(a) < F.month(since)) | (
        (F.month(a) == F.month(since)) & (F.dayofmonth(a) < F.dayofmonth(since))
    )
    return (F.year(a) - F.year(since) - F.when(not_reached, 1).otherwise(0)).cast("int")


# ---------------------------------------------------------------- product


def dim_product(
    products: DataFrame,
    category_rules: Sequence[tuple[str, str]] = DEFAULT_CATEGORY_RULES,
) -> DataFrame:
    """One row per product id from the product file, with category, diet flag, capacity and container.

    Rows whose trimmed code is not an integer are skipped.  When an id has
    several differing rows, the lowest (description, presentation), NULL last, wins.
    """
    pid = try_integer("product_code")
    rows = products.where(pid.isNotNull()).select(pid.alias("product_id"), "description", "presentation")
    pick = F.min(F.struct(*_nulls_last("description"), *_nulls_last("presentation"))).alias("w")
    winners = rows.groupBy("product_id").agg(pick)
    desc = F.coalesce(F.trim(F.col("w.description")), F.lit(UNKNOWN))
    pres = F.coalesce(F.trim(F.col("w.presentation")), F.lit(UNKNOWN))
    cap = capacity_ml(F.col("w.presentation"))
    shaped = winners.select(
        "product_id",
        desc.alias("description"),
        category_expr(desc, category_rules).alias("category"),
        pres.alias("presentation"),
        _word(desc, "diet").alias("is_diet"),
        cap.alias("capacity_ml"),
        container_expr(F.col("w.presentation"), cap).alias("container"),
    )
    keyed = assign_surrogate_keys(shaped, ["product_id"], "product_key")
    return keyed.select(
        "product_key", "product_id", "description", "category", "presentation", "is_diet", "capacity_ml", "container"
    )


# ---------------------------------------------------------------- customer


def stacked_customers(wholesale: DataFrame, retail: DataFrame) -> DataFrame:
    """Both customer feeds stacked and tagged with their feed name."""
    return wholesale.withColumn("feed", F.lit("wholesale")).unionByName(retail.withColumn("feed", F.lit("retail")))


def region_lookup(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Region by (state, city) and by zipcode (leading zeros ignored), both normalised.

    A place listed under several regions takes the lowest unified spelling.
    """
    base = regions.where(F.col("region").isNotNull()).select(
        region_name("region").alias("_region"),
        collation_key(F.trim("state")).alias("_state"),
        collation_key(F.trim("city")).alias("_city"),
        F.regexp_replace(F.trim("zipcode"), "^0+", "").alias("_zip"),
    )
    by_place = (
        base.where(F.col("_state").isNotNull() & F.col("_city").isNotNull())
        .groupBy("_state", "_city")
        .agg(F.min("_region").alias("_region_place"))
    )
    by_zip = base.where(F.col("_zip").isNotNull() & (F.col("_zip") != "")).groupBy("_zip").agg(
        F.min("_region").alias("_region_zip")
    )
    return by_place, by_zip


def dim_customer(wholesale: DataFrame, retail: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per trimmed customer id over both feeds.

    ``customer_type`` is ``Wholesale`` when the id is in the wholesale feed, else
    ``Retail``; attributes come from that feed, lowest (name, birth date, city,
    state, zipcode) raw text winning, NULL last.  ``region`` is looked up in the
    region file by state and city, then by zipcode, else NULL.
    """
    rows = stacked_customers(wholesale, retail).select(
        F.trim("customer_id").alias("customer_id"),
        F.when(F.col("feed") == "wholesale", 0).otherwise(1).alias("feed_rank"),
        "full_name",
        "birth_date",
        "city",
        "state",
        "zipcode",
    )
    rows = rows.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    pick = F.min(
        F.struct(
            F.col("feed_rank"),
            *_nulls_last("full_name"),
            *_nulls_last("birth_date"),
            *_nulls_last("city"),
            *_nulls_last("state"),
            *_nulls_last("zipcode"),
        )
    ).alias("w")
    winners = rows.groupBy("customer_id").agg(pick)
    shaped = winners.select(
        "customer_id",
        F.coalesce(F.trim("w.full_name"), F.lit(UNKNOWN)).alias("full_name"),
        try_date(F.col("w.birth_date")).alias("birth_date"),
        F.when(F.col("w.feed_rank") == 0, F.lit("Wholesale")).otherwise(F.lit("Retail")).alias("customer_type"),
        F.trim("w.city").alias("city"),
        F.trim("w.state").alias("state"),
        F.trim("w.zipcode").alias("zipcode"),
    )
    by_place, by_zip = region_lookup(regions)
    located = (
        shaped.withColumn("_state", collation_key(F.col("state")))
        .withColumn("_city", collation_key(F.col("city")))
        .withColumn("_zip", F.regexp_replace(F.col("zipcode"), "^0+", ""))
        .join(by_place, ["_state", "_city"], "left")
        .join(by_zip, ["_zip"], "left")
        .withColumn("region", F.coalesce("_region_place", "_region_zip"))
    )
    keyed = assign_surrogate_keys(located, ["customer_id"], "customer_key")
    return keyed.select(
        "customer_key", "customer_id", "full_name", "birth_date", "customer_type", "city", "state", "region", "zipcode"
    )


def customer_feed_conflicts(wholesale: DataFrame, retail: DataFrame) -> DataFrame:
    """Customer ids in both feeds, or with two or more distinct rows within one feed."""
    rows = stacked_customers(wholesale, retail).withColumn("_id", F.trim("customer_id"))
    rows = rows.where(F.col("_id").isNotNull() & (F.col("_id") != ""))
    raw = F.struct("customer_id", "full_name", "birth_date", "city", "state", "zipcode")
    per_feed = rows.groupBy("_id", "feed").agg(F.count_distinct(F.to_json(raw)).alias("_distinct_in_feed"))
    feeds = per_feed.groupBy("_id").agg(
        F.max(F.when(F.col("feed") == "wholesale", True).otherwise(False)).alias("in_wholesale"),
        F.max(F.when(F.col("feed") == "retail", True).otherwise(False)).alias("in_retail"),
        F.max("_distinct_in_feed").alias("_max_in_feed"),
    )
    overall = rows.groupBy("_id").agg(
        F.count_distinct(F.to_json(raw)).alias("distinct_rows"),
        F.count_distinct(F.trim("full_name")).alias("distinct_names"),
    )
    out = feeds.join(overall, "_id")
    out = out.where((F.col("in_wholesale") & F.col("in_retail")) | (F.col("_max_in_feed") >= 2))
    return out.select(
        F.col("_id").alias("customer_id"), "in_wholesale", "in_retail", "distinct_rows", "distinct_names"
    )


# ---------------------------------------------------------------- employee


def dim_employee(
    staff: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    age_bands: Sequence[tuple[int, str]] = DEFAULT_AGE_BANDS,
) -> DataFrame:
    """One row per trimmed employee id from the staff sheet, plus the unknown member (key -1).

    Among differing rows the lowest (name, employment date, birth date) raw text
    wins, NULL last.  Age and seniority are completed years at ``as_of``, never
    the clock.
    """
    rows = staff.withColumn("employee_id", F.trim("employee_id"))
    rows = rows.where(
        F.col("employee_id").isNotNull()
        & (F.col("employee_id") != "")
        & (F.col("employee_id") != UNKNOWN_EMPLOYEE_ID)
    )
    pick = F.min(
        F.struct(
            *_nulls_last("full_name"),
            *_nulls_last("employment_date"),
            *_nulls_last("birth_date"),
            F.col("gender"),
            F.col("category"),
            F.col("education_level"),
        )
    ).alias("w")
    winners = rows.groupBy("employee_id").agg(pick)
    birth = try_date(F.col("w.birth_date"))
    hired = try_date(F.col("w.employment_date"))
    age = completed_years(birth, as_of)
    shaped = winners.select(
        "employee_id",
        F.coalesce(F.trim("w.full_name"), F.lit(UNKNOWN)).alias("full_name"),
        F.trim("w.gender").alias("gender"),
        F.trim("w.category").alias("category"),
        hired.alias("hire_date"),
        F.trim("w.education_level").alias("education_level"),
        age.alias("age"),
        birth.alias("birth_date"),
        completed_years(hired, as_of).alias("seniority"),
        age_band_expr(age, age_bands).alias("age_band"),
    )
    keyed = assign_surrogate_keys(shaped, ["employee_id"], "employee_key")
    cols = [
        "employee_key",
        "employee_id",
        "full_name",
        "gender",
        "category",
        "hire_date",
        "education_level",
        "age",
        "birth_date",
        "seniority",
        "age_band",
    ]
    return keyed.select(cols).unionByName(unknown_employee(staff.sparkSession).select(cols))


def unknown_employee(spark: SparkSession) -> DataFrame:
    """The unknown-employee member: key -1 with the historical placeholder id."""
    schema = T.StructType(
        [
            T.StructField("employee_key", T.IntegerType()),
            T.StructField("employee_id", T.StringType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("hire_date", T.DateType()),
            T.StructField("education_level", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("birth_date", T.DateType()),
            T.StructField("seniority", T.IntegerType()),
            T.StructField("age_band", T.StringType()),
        ]
    )
    row = (UNKNOWN_KEY, UNKNOWN_EMPLOYEE_ID, UNKNOWN, UNKNOWN, UNKNOWN, None, UNKNOWN, None, None, None, UNKNOWN)
    return spark.createDataFrame([row], schema)


# ---------------------------------------------------------------- geography and branch


def dim_geography(regions: DataFrame) -> DataFrame:
    """One row per place of the region file, plus the unknown member (key -1).

    Rows need region, state and city.  Places are equal when all four columns
    agree ignoring case and trailing blanks (NULL zipcodes equal); each column
    keeps its lowest raw spelling.
    """
    rows = regions.where(F.col("region").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull())
    keys = [collation_key(c).alias(f"_{c}") for c in ("region", "state", "city", "zipcode")]
    places = rows.groupBy(*keys).agg(
        F.min("region").alias("region"),
        F.min("state").alias("state"),
        F.min("city").alias("city"),
        F.min("zipcode").alias("zipcode"),
    )
    keyed = assign_surrogate_keys(places, ["_region", "_state", "_city", "_zipcode"], "geography_key")
    cols = ["geography_key", "region", "state", "city", "zipcode"]
    unknown = regions.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN, UNKNOWN, UNKNOWN, UNKNOWN)],
        "geography_key int, region string, state string, city string, zipcode string",
    )
    return keyed.select(cols).unionByName(unknown)


def dim_branch(spark: SparkSession) -> DataFrame:
    """The three branch rows: unknown (-1), retail (1) and wholesale (2)."""
    return spark.createDataFrame(list(BRANCH_ROWS), "branch_key int, branch_id int, branch_type string")


# ---------------------------------------------------------------- incremental
