"""Column layouts of the passenger tables and the manifest files."""

from __future__ import annotations

from pyspark.sql import types as T

ID_COL = "passenger_id"
TARGET_COL = "survived"

# The seven predictors every model reads, and their kinds.
NUMERIC_PREDICTORS = ["pclass", "age", "sibsp", "parch", "fare"]
TEXT_PREDICTORS = ["sex", "embarked"]
PREDICTORS = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]

# Header of a labelled manifest file, in file order, and the column each field binds to.
LABELLED_HEADER = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
                   "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
UNLABELLED_HEADER = [h for h in LABELLED_HEADER if h != "Survived"]

# Declared type of each field: "long"/"int" must be integers, "double" numbers, else text.
FIELD_TYPES = {
    "PassengerId": "long", "Survived": "int", "Pclass": "int", "Name": "string",
    "Sex": "string", "Age": "double", "SibSp": "int", "Parch": "int",
    "Ticket": "string", "Fare": "double", "Cabin": "string", "Embarked": "string",
}

# Declared widths of the text fields, in characters.
MAX_LENGTHS = {"Name": 128, "Sex": 8, "Ticket": 20, "Cabin": 15, "Embarked": 3}

LABELLED_KIND = "labelled"
UNLABELLED_KIND = "unlabelled"
KIND_PREFIXES = {LABELLED_KIND: "inbound/labelled/", UNLABELLED_KIND: "inbound/unlabelled/"}


def column_name(field: str) -> str:
    """Snake-case table column for a header field (PassengerId -> passenger_id)."""
    out = []
    for i, ch in enumerate(field):
        if ch.isupper() and i > 0 and not field[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    name = "".join(out)
    return {"sib_sp": "sibsp"}.get(name, name)


def spark_type(kind: str) -> T.DataType:
    return {"long": T.LongType(), "int": T.IntegerType(),
            "double": T.DoubleType(), "string": T.StringType()}[kind]


def header_for(kind: str) -> list[str]:
    return LABELLED_HEADER if kind == LABELLED_KIND else UNLABELLED_HEADER


def passenger_schema(labelled: bool = True) -> T.StructType:
    header = LABELLED_HEADER if labelled else UNLABELLED_HEADER
    return T.StructType([T.StructField(column_name(h), spark_type(FIELD_TYPES[h]), True)
                         for h in header])


PASSENGER_COLUMNS = [column_name(h) for h in LABELLED_HEADER]
NEW_PASSENGER_COLUMNS = [column_name(h) for h in UNLABELLED_HEADER]
