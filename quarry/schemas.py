"""Load schemas of the three datasets and the code list used to route businesses.

A load schema is an ordered list of :class:`Column` (name, type, required).
Types are the two the tables use: ``STRING`` and ``FLOAT64`` (a double).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = "STRING"
FLOAT64 = "FLOAT64"
BOOL = "BOOL"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return T.DoubleType() if self.type == FLOAT64 else T.StringType()


@dataclass(frozen=True)
class LoadSchema:
    """Ordered columns of one load table, with the field its rows are keyed on."""

    name: str
    columns: tuple[Column, ...]
    key: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        """Spark schema of the table; ``required`` is enforced by the router, not here."""
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {'DOUBLE' if c.type == FLOAT64 else 'STRING'}" for c in self.columns)


def _cols(spec: str, nullable: tuple[str, ...] = ()) -> tuple[Column, ...]:
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(Column(name, FLOAT64 if typ == "d" else STRING, name not in nullable))
    return tuple(out)


BUSINESS = LoadSchema(
    "business",
    _cols(
        "business_id s, name s, address s, state s, city s, postal_code s, hours s, is_open d, "
        "latitude d, longitude d, review_count d, stars d, categories s, attributes s",
        nullable=("hours", "categories", "attributes"),
    ),
    key="business_id",
)

REVIEW = LoadSchema(
    "review",
    _cols(
        "review_id s, user_id s, business_id s, date s, text s, cool d, stars d, useful d, funny d"
    ),
    key="review_id",
)

USER = LoadSchema(
    "user",
    _cols(
        "user_id s, name s, member_since s, review_count d, friends s, elite s, cool d, fans d, "
        "useful d, funny d, average_stars d, compliment_more d, compliment_writer d, "
        "compliment_funny d, compliment_plain d, compliment_note d, compliment_profile d, "
        "compliment_hot d, compliment_photos d, compliment_cool d, compliment_list d, "
        "compliment_cute d"
    ),
    key="user_id",
)

SCHEMAS = {s.name: s for s in (BUSINESS, REVIEW, USER)}

# State codes that count as US: the 50 states plus DC, GU, MH, PR, PW and VI
# (AS, FM and MP are not in the list).  Compared after upper-casing.
US_STATE_CODES = (
    "AK AL AR AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MH MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA PR PW RI SC SD TN TX UT VA VI VT WA WI WV WY"
).split()

# Columns of every raw line table: one row per line of a landed file.
LINE_COLUMNS = ("src_file", "file_time", "line_no", "value")
LINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("file_time", T.TimestampType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Raw line tables of each dataset and the id lists that filter them.
LINE_TABLES = {"business": "business_lines", "review": "review_lines", "user": "user_lines"}
ID_LIST_TABLES = {"business": "business_id_files", "user": "user_id_files"}
