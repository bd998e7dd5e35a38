"""Per-user reads of a table: column grants, a row filter and masks.

A policy produces what a principal may see of a table; it is applied as
``where`` and ``select`` on the DataFrame and is not a security boundary:
whoever can read the files can read around it. Principal names compare
ignoring case.

Order of application: grants are checked, the row filter and the caller's
predicate and sort run on true values, then masks replace values, then the
granted columns are selected. Masked values are drawn anew for every read
and are never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_constant(data_type: str) -> object:
    """What a masked value of this type shows: xxxx, 0, false, or the start of 1900."""
    if data_type.startswith(("string", "char", "varchar")):
        return "xxxx"
    if data_type == "boolean":
        return False
    if data_type == "binary":
        return bytearray(1)
    if data_type == "timestamp":
        return "1900-01-01T00:00:00Z"
    return "1900-01-01" if data_type.startswith(("date", "timestamp")) else 0


@dataclass(frozen=True)
class Mask:
    """Replaces a column's values: ``kind`` is 'default' (``constant``, or if that
    is None the one for the column's type) or 'random' (a whole number from
    ``low`` to ``high``). NULL stays NULL.

    With ``key`` set, a random mask is a keyed hash of the value instead of a
    fresh draw, so the same key shows the same masked values (for checks).
    """

    kind: str
    constant: object = None
    low: int = 1
    high: int = 100
    key: str | None = None

    def apply(self, c: Column, data_type: str) -> Column:
        if self.kind == "default":
            constant = default_constant(data_type) if self.constant is None else self.constant
            value = F.lit(constant).cast(data_type)
        elif self.kind == "random" and self.key is not None:
            value = (F.pmod(F.xxhash64(c, F.lit(self.key)), F.lit(self.high - self.low + 1)) + F.lit(self.low)).cast(data_type)
        elif self.kind == "random":
            value = (F.floor(F.rand() * F.lit(self.high - self.low + 1)) + F.lit(self.low)).cast(data_type)
        else:
            raise ValueError(f"unknown mask kind {self.kind}")
        return F.when(c.isNotNull(), value)


@dataclass(frozen=True)
class TablePolicy:
    """Grants, row filter and masks of one table.

    ``grants`` maps a principal to its readable columns (None: all columns).
    ``row_filter`` maps a principal to a predicate on the row; a principal
    that is not listed sees no rows while the filter is on (None: no filter).
    ``masks`` maps a principal to the masks of its columns.
    """

    grants: Mapping[str, Sequence[str] | None]
    row_filter: Mapping[str, Callable[[], Column]] | None = None
    masks: Mapping[str, Mapping[str, Mask]] = field(default_factory=dict)

    def _find(self, mapping: Mapping[str, object] | None, principal: str):
        if mapping is None:
            return None
        for k, v in mapping.items():
            if k.lower() == principal.lower():
                return v
        return None

    def has_grant(self, principal: str) -> bool:
        return any(k.lower() == principal.lower() for k in self.grants)

    def granted(self, principal: str, columns: Sequence[str]) -> list[str]:
        if not self.has_grant(principal):
            raise PermissionError(f"{principal} has no grant on this table")
        allowed = self._find(self.grants, principal)
        return list(columns) if allowed is None else [c for c in columns if c in allowed]

    def check_columns(self, principal: str, requested: Sequence[str], all_columns: Sequence[str]) -> list[str]:
        """The requested columns (``*`` is every column); any ungranted one is an error."""
        wanted = list(all_columns) if list(requested) == ["*"] else list(requested)
        allowed = set(self.granted(principal, all_columns))
        denied = [c for c in wanted if c not in allowed]
        if denied:
            raise PermissionError(f"{principal} may not read {', '.join(denied)}")
        return wanted

    def row_predicate(self, principal: str) -> Column:
        if self.row_filter is None:
            return F.lit(True)
        pred = self._find(self.row_filter, principal)
        return F.lit(False) if pred is None else pred()

    def masks_of(self, principal: str) -> Mapping[str, Mask]:
        return self._find(self.masks, principal) or {}

    def without_masks(self) -> TablePolicy:
        return replace(self, masks={})

    def without_row_filter(self) -> TablePolicy:
        return replace(self, row_filter=None)


def read_as(
    df: DataFrame,
    policy: TablePolicy,
    principal: str,
    columns: Sequence[str] = ("*",),
    where: Column | None = None,
    order: Sequence[Column] = (),
    user_column: str | None = None,
) -> DataFrame:
    """What ``principal`` gets for ``SELECT columns FROM df WHERE where ORDER BY order``.

    Grants are checked first. The row filter, ``where`` and ``order`` see true
    values; masks are applied last. ``user_column`` adds the reading user's
    name as a column, as ``USER_NAME()`` would.
    """
    wanted = policy.check_columns(principal, columns, df.columns)
    visible = df.where(policy.row_predicate(principal))
    if where is not None:
        visible = visible.where(where)
    if order:
        visible = visible.orderBy(*order)
    masks = policy.masks_of(principal)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = [masks[c].apply(F.col(c), types[c]).alias(c) if c in masks else F.col(c) for c in wanted]
    if user_column:
        out = [F.lit(principal).alias(user_column), *out]
    return visible.select(*out)


def read_as_each(
    df: DataFrame,
    policy: TablePolicy,
    principals: DataFrame,
    user_name: str = "user_name",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The table as every principal of ``principals`` sees it, in one scan.

    Each row is tagged with the policy keys of the principals allowed to see
    it (at most one per policy entry), exploded, and joined to the principals
    on the case-folded name. Columns a principal may not read are NULL; masks
    apply per principal. Principals without a grant get no rows.
    """
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    keys = [k for k in policy.grants]
    tags = [F.when(policy.row_predicate(k), F.lit(k.lower())) for k in keys]
    tagged = df.withColumn("_viewer", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    readers = principals.select(F.col(user_name), F.lower(F.col(user_name)).alias("_viewer"))
    joined = tagged.join(readers, "_viewer")
    out = [F.col(user_name)]
    for c in cols:
        expr = None
        for k in keys:
            allowed = c in policy.granted(k, df.columns)
            mask = policy.masks_of(k).get(c)
            value = (mask.apply(F.col(c), types[c]) if mask else F.col(c)) if allowed else F.lit(None).cast(types[c])
            cond = F.col("_viewer") == F.lit(k.lower())
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        out.append(expr.alias(c))
    return joined.select(*out)


def denied_principals(principals: DataFrame, policy: TablePolicy, user_name: str = "user_name") -> DataFrame:
    """Principals of ``principals`` that hold no grant on the table."""
    granted = [k.lower() for k in policy.grants]
    return principals.where(~F.lower(F.col(user_name)).isin(granted))


def count_visible_by(
    df: DataFrame, policy: TablePolicy, principals: DataFrame, key: str, user_name: str = "user_name",
    count_name: str = "row_count",
) -> DataFrame:
    """Rows per ``key`` value as each principal allowed to read ``key`` sees them.

    The row filter applies before counting; rows are counted per policy entry
    first (a partial aggregate), then matched to principals.
    """
    keys = [k for k in policy.grants if key in policy.granted(k, df.columns)]
    tags = [F.when(policy.row_predicate(k), F.lit(k.lower())) for k in keys]
    counts = (
        df.select(F.col(key), F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("_viewer"))
        .groupBy("_viewer", key)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    readers = principals.select(F.col(user_name), F.lower(F.col(user_name)).alias("_viewer"))
    return counts.join(readers, "_viewer").select(user_name, key, count_name)
