"""Table specs: the declared schema and cleaning rules of each raw table.

A spec is the single place that says what a table looks like and how it is
cleaned.  The cleaning pipeline in :mod:`retail_lake.operators.cleaning` is
generic and reads every rule from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORE_SCHEMA = _schema(("t_id", T.StringType()), ("nom", T.StringType()), ("ubic", T.StringType()))

ARTICLE_SCHEMA = _schema(
    ("art_id", T.StringType()),
    ("nom", T.StringType()),
    ("cat", T.StringType()),
    ("prec", MONEY),
    ("stock", T.LongType()),
    ("fcre", T.TimestampNTZType()),
    ("fmod", T.TimestampNTZType()),
)

SALE_SCHEMA = _schema(
    ("v_id", T.StringType()),
    ("t_id", T.StringType()),
    ("v_dt", T.TimestampNTZType()),
    ("total", MONEY),
)

# The trusted sales table after cleaning: the sale time is renamed to fecha.
TRUSTED_SALE_SCHEMA = _schema(
    ("v_id", T.StringType()),
    ("t_id", T.StringType()),
    ("fecha", T.TimestampNTZType()),
    ("total", MONEY),
)

SALE_LINE_SCHEMA = _schema(
    ("det_id", T.StringType()),
    ("v_id", T.StringType()),
    ("art_id", T.StringType()),
    ("m_und", T.StringType()),
    ("cant", QUANTITY),
    ("sub_tot", MONEY),
)

# A sales extract run as the source returns it, tagged with its run id and start time.
SALE_EXTRACT_SCHEMA = _schema(
    ("v_id", T.StringType()),
    ("t_id", T.StringType()),
    ("v_dt", T.TimestampNTZType()),
    ("total", MONEY),
    ("ext_id", T.LongType()),
    ("ext_ts", T.TimestampNTZType()),
)


@dataclass(frozen=True)
class TableSpec:
    """Declared contract and cleaning rules of one table.

    ``key`` is the dedup key, compared exactly as stored.  The survivor of a key
    group is the first row with every ``required`` column present, then by every
    other column in schema order, ascending, NULLs last.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] | None
    raw_folder: str
    raw_prefix: str
    trusted_name: str
    required: tuple[str, ...] = ()
    trim_keys: tuple[str, ...] = ()
    trim_text: tuple[str, ...] = ()
    null_if_nonpositive: tuple[str, ...] = ()
    null_if_negative: tuple[str, ...] = ()
    fills: tuple[tuple[str, str], ...] = ()
    renames: tuple[tuple[str, str], ...] = ()
    multiline: bool = False
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def survivor_order(self) -> list[str]:
        keys = set(self.key or ())
        return [c for c in self.columns if c not in keys]

    @property
    def trusted_schema(self) -> T.StructType:
        renames = dict(self.renames)
        return T.StructType(
            [T.StructField(renames.get(f.name, f.name), f.dataType, True) for f in self.schema.fields]
        )


STORES = TableSpec(
    name="tienda",
    schema=STORE_SCHEMA,
    key=("t_id",),
    raw_folder="tienda",
    raw_prefix="tienda",
    trusted_name="tienda",
    required=("nom", "ubic"),
    trim_text=("nom", "ubic"),
    multiline=True,
)

ARTICLES = TableSpec(
    name="articulo",
    schema=ARTICLE_SCHEMA,
    key=("art_id",),
    raw_folder="articulo",
    raw_prefix="articulo",
    trusted_name="articulo",
    required=("nom", "cat"),
    trim_text=("nom", "cat"),
    null_if_nonpositive=("prec",),
    null_if_negative=("stock",),
    fills=(("fmod", "fcre"),),
    multiline=True,
)

# The sales folder is singular while its file prefix and trusted name are plural.
SALES = TableSpec(
    name="venta",
    schema=SALE_SCHEMA,
    key=("v_id",),
    raw_folder="venta",
    raw_prefix="ventas",
    trusted_name="ventas",
    required=("t_id", "v_dt"),
    trim_keys=("v_id", "t_id"),
    null_if_negative=("total",),
    renames=(("v_dt", "fecha"),),
)

SALE_LINES = TableSpec(
    name="detalle_venta",
    schema=SALE_LINE_SCHEMA,
    key=("det_id",),
    raw_folder="detalle_venta",
    raw_prefix="detalle_venta",
    trusted_name="detalle_venta",
    required=("v_id", "art_id"),
    trim_keys=("det_id", "v_id", "art_id"),
    trim_text=("m_und",),
    null_if_negative=("cant", "sub_tot"),
)

# The same sales table ingested without a key: repeated extracts are merged by
# keeping one copy of identical rows.
SALES_KEYLESS = TableSpec(
    name="venta",
    schema=SALE_SCHEMA,
    key=None,
    raw_folder="venta",
    raw_prefix="ventas",
    trusted_name="ventas",
)

SPECS = {s.name: s for s in (STORES, ARTICLES, SALES, SALE_LINES)}

RAW_TABLES = ("tienda", "articulo", "venta", "detalle_venta", "ext_venta")

RAW_SCHEMAS = {
    "tienda": STORE_SCHEMA,
    "articulo": ARTICLE_SCHEMA,
    "venta": SALE_SCHEMA,
    "detalle_venta": SALE_LINE_SCHEMA,
    "ext_venta": SALE_EXTRACT_SCHEMA,
}
