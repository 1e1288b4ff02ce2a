"""Declared schemas of the project's tables and a reader that enforces them.

Reading with a declared schema means a file whose columns or types drift
fails loudly instead of silently changing every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

# properties_2017: one assessor record per row, in stored column order.
PROPERTY_COLUMNS = [
    ("id", _L), ("parcelid", _L), ("airconditioningtypeid", _L),
    ("architecturalstyletypeid", _L), ("basementsqft", _D), ("bathroomcnt", _D),
    ("bedroomcnt", _D), ("buildingclasstypeid", _L), ("buildingqualitytypeid", _L),
    ("calculatedbathnbr", _D), ("calculatedfinishedsquarefeet", _D),
    ("finishedsquarefeet12", _D), ("fips", _D), ("fireplacecnt", _D),
    ("fullbathcnt", _D), ("garagecarcnt", _D), ("garagetotalsqft", _D),
    ("hashottuborspa", _S), ("heatingorsystemtypeid", _L), ("latitude", _D),
    ("longitude", _D), ("lotsizesquarefeet", _D), ("poolcnt", _D),
    ("propertycountylandusecode", _S), ("propertylandusetypeid", _L),
    ("propertyzoningdesc", _S), ("rawcensustractandblock", _D), ("regionidcity", _L),
    ("regionidcounty", _L), ("regionidneighborhood", _L), ("regionidzip", _L),
    ("roomcnt", _D), ("storytypeid", _L), ("threequarterbathnbr", _D),
    ("typeconstructiontypeid", _L), ("unitcnt", _D), ("yardbuildingsqft17", _D),
    ("yearbuilt", _D), ("numberofstories", _D), ("structuretaxvaluedollarcnt", _D),
    ("taxvaluedollarcnt", _D), ("assessmentyear", _D), ("landtaxvaluedollarcnt", _D),
    ("taxamount", _D), ("taxdelinquencyflag", _S), ("taxdelinquencyyear", _D),
    ("censustractandblock", _D),
]

SALE_COLUMNS = [
    ("id", _L), ("parcelid", _L), ("logerror", _D), ("transactiondate", _S),
    ("recorded_at", T.TimestampNTZType()),
]

# The seven code lookups: table name -> (key column, description column).
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

CUSTOMER_COLUMNS = [
    ("customer_id", _L), ("gender", _S), ("age", _L), ("annual_income", _L),
    ("spending_score", _L),
]

SURVEY_COLUMNS = [
    ("Respondent", _L), ("MainBranch", _S), ("Hobbyist", _S), ("Age", _D),
    ("Age1stCode", _S), ("YearsCode", _S), ("YearsCodePro", _S), ("Gender", _S),
    ("Country", _S), ("EdLevel", _S), ("Employment", _S), ("ConvertedComp", _D),
    ("WorkWeekHrs", _D), ("LanguageWorkedWith", _S), ("JobSat", _S), ("CompFreq", _S),
    ("NEWOvertime", _S), ("PurchaseWhat", _S),
]

FLOWER_COLUMNS = [
    ("flower_id", _L), ("sepal_length", _D), ("sepal_width", _D),
    ("petal_length", _D), ("petal_width", _D), ("species", _S),
]


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "properties_2017": _struct(PROPERTY_COLUMNS),
    "predictions_2017": _struct(SALE_COLUMNS),
    "mall_customers": _struct(CUSTOMER_COLUMNS),
    "survey_responses": _struct(SURVEY_COLUMNS),
    "flower_measurements": _struct(FLOWER_COLUMNS),
    **{name: _struct([(k, _L), (d, _S)]) for name, (k, d) in LOOKUPS.items()},
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Tables without a declared schema are read as stored.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
