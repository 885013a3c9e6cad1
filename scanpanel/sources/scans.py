"""Declared schemas and readers for the scan panel tables.

Three tables make up a delivery folder:

* ``cereal_scans``: raw (store, month, upc) scan rows as delivered, with all
  market attributes denormalised onto each row.  Grows with the data.
* ``product_catalog``: one row per UPC.  A dimension of bounded size.
* ``store_roster``: one row per store.  Grows with the number of stores.

Readers check the file schema against the declared one before reading, then
read with the declared schema so that no type is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.scalar import nan_to_null

HOLIDAY_FLAGS = ["christmas_mon", "halloween_mon", "thanksgiving_mon", "newyear_mon", "easter_mon", "july4th_mon"]
CROPS = ["corn", "wheat", "rice", "oat", "barley", "sugar"]
PROCESS_FLAGS = ["shredding", "flaking", "puffing", "baking", "extrusion"]
NUTRIENTS = [
    "totalfatg", "saturatedfatg", "sodiummg", "totalcarbohydratesg", "dietaryfiberg", "sugarsg",
    "proteing", "vitaminamg", "ironmg", "vitaminciu", "calciummg",
]
COST_INSTRUMENTS = [
    "retailprofperquant_mon", "retailmargin_mon", "distance_gasoline", "electricityprice_midwest",
    "advertising_chi", "foldingpaperboard_ppi", "brands_factory",
]

_D, _I, _L, _S = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType()


def _scan_fields() -> list[T.StructField]:
    fields = [
        ("store", _L), ("month", _I), ("upc", _S), ("brandname", _S), ("manufacturername", _S),
        ("kids", _I), ("qty", _D), ("quant_mon", _D), ("price_mon", _D), ("age9", _D),
    ]
    fields += [(h, _I) for h in ["newyear_mon", "easter_mon", "july4th_mon", "halloween_mon",
                                 "thanksgiving_mon", "christmas_mon"]]
    fields += [(f"{c}_price_us", _D) for c in CROPS]
    fields += [(f"{c}_g", _D) for c in CROPS]
    fields += [(f"{c}_g_price", _D) for c in CROPS]
    fields += [(c, _D) for c in COST_INSTRUMENTS]
    fields += [(p, _I) for p in PROCESS_FLAGS]
    fields += [(n, _D) for n in NUTRIENTS]
    fields += [("promo_note", _S), ("loaded_at", T.TimestampNTZType())]
    return [T.StructField(name, dtype, True) for name, dtype in fields]


SCAN_SCHEMA = T.StructType(_scan_fields())

CATALOG_SCHEMA = T.StructType([
    T.StructField("upc", _S, True),
    T.StructField("brandname", _S, True),
    T.StructField("manufacturername", _S, True),
    T.StructField("kids", _I, True),
    T.StructField("qty", _D, True),
    T.StructField("pack_grams", _D, True),
    T.StructField("introduced_month", _I, True),
    T.StructField("discontinued_month", _I, True),
])

ROSTER_SCHEMA = T.StructType([
    T.StructField("store", _L, True),
    T.StructField("chain", _S, True),
    T.StructField("city", _S, True),
    T.StructField("zone", _I, True),
    T.StructField("sqft", _L, True),
    T.StructField("opened_month", _I, True),
    T.StructField("closed_month", _I, True),
])


class SchemaMismatch(ValueError):
    """The files do not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType, table: str,
                  fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema after checking the files' own schema."""
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.format(fmt).schema(declared).load(path)


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(located)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(f.name).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def read_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw scan rows with the declared schema; NaN is read as NULL."""
    raw = read_declared(spark, table_path(source_dir, "cereal_scans"), SCAN_SCHEMA, "cereal_scans")
    return nan_as_null(raw)


def read_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "product_catalog"), CATALOG_SCHEMA, "product_catalog")


def read_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "store_roster"), ROSTER_SCHEMA, "store_roster")
