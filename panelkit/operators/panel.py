"""Panel operators: eligibility, lags and leads, event-time flags, spells.

Every window here is partitioned by the unit, and a unit holds at most one
row per period, so no window partition grows beyond the number of periods.
Offsets count rows present, not calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.ordering import global_positions


def eligible(rev: str = "rev", gdp: str = "gdp", pop: str = "per_pop",
             min_rev: float = 10.0, min_gdp: float = 100.0, min_pop: float = 300.0) -> Column:
    """True when revenue >= min_rev, GDP >= min_gdp and population > min_pop.

    A null input makes the row not eligible (never null).
    """
    cond = (F.col(rev) >= min_rev) & (F.col(gdp) >= min_gdp) & (F.col(pop) > min_pop)
    return F.coalesce(cond, F.lit(False))


def eligibility_label(cond: Column, yes: str = "eligible", no: str = "not eligible") -> Column:
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def unit_window(unit: str, time: str) -> Window:
    return Window.partitionBy(unit).orderBy(time)


def add_lags(df: DataFrame, col: str, unit: str, time: str, lags: Sequence[int],
             name: str = "{col}_lag{k}") -> DataFrame:
    """Value ``k`` rows earlier within the unit, for each ``k`` in ``lags``."""
    w = unit_window(unit, time)
    return df.withColumns({name.format(col=col, k=k): F.lag(col, k).over(w) for k in lags})


def add_leads(df: DataFrame, col: str, unit: str, time: str, leads: Sequence[int],
              name: str = "{col}_lead{k}") -> DataFrame:
    """Value ``k`` rows later within the unit, for each ``k`` in ``leads``."""
    w = unit_window(unit, time)
    return df.withColumns({name.format(col=col, k=k): F.lead(col, k).over(w) for k in leads})


def lag_after_filter(df: DataFrame, keep: Column, col: str, unit: str, time: str,
                     name: str) -> DataFrame:
    """Keep rows matching ``keep``, then the previous kept row's ``col``."""
    w = unit_window(unit, time)
    return df.filter(keep).withColumn(name, F.lag(col, 1).over(w))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _all_equal(cols: Sequence[Column], value: int) -> Column:
    out = cols[0] == value
    for c in cols[1:]:
        out = out & (c == value)
    return out


EVENT_FLAGS = (
    "mpprior1", "mpprior2", "mpprior3", "mpprior4", "mpprior5",
    "mpconn1", "mpconn2", "mpconn3", "mpconn4", "mpconn5",
    "mppost1", "mppost2", "mppost3", "mppost4",
)


def event_flags(df: DataFrame, treat: str, unit: str, time: str,
                n_prior: int = 5, n_conn: int = 5, n_post: int = 4) -> DataFrame:
    """Event-time indicators around treatment spells, in rows of the unit.

    With ``D[k]`` the treatment ``k`` rows ahead (behind when negative):

    * ``mpprior k`` (k < n_prior): D[0..k-1] all 0 and D[k] = 1;
      ``mpprior{n_prior}``: D[0..n_prior] all 0.
    * ``mpconn k`` (k < n_conn): D[0..-(k-1)] all 1 and D[-k] = 0;
      ``mpconn{n_conn}``: D[0] = 1 and none of the earlier conn flags.
    * ``mppost k`` (k < n_post): D[0..-(k-1)] all 0 and D[-k] = 1;
      ``mppost{n_post}``: D[-n_post..0] all 0.

    A condition that needs a null or a missing row is false; flags are 0/1.
    All offsets share one window, so the rows are shuffled and sorted once.
    """
    w = unit_window(unit, time)
    d = F.col(treat)
    ahead = {k: F.lead(treat, k).over(w) for k in range(1, n_prior + 1)}
    back = {k: F.lag(treat, k).over(w) for k in range(1, max(n_conn, n_post) + 1)}

    def at(k: int) -> Column:
        return d if k == 0 else (ahead[k] if k > 0 else back[-k])

    flags: dict[str, Column] = {}
    for k in range(1, n_prior):
        flags[f"mpprior{k}"] = _flag(_all_equal([at(j) for j in range(0, k)], 0) & (at(k) == 1))
    flags[f"mpprior{n_prior}"] = _flag(_all_equal([at(j) for j in range(0, n_prior + 1)], 0))
    conn = []
    for k in range(1, n_conn):
        cond = _all_equal([at(-j) for j in range(0, k)], 1) & (at(-k) == 0)
        flags[f"mpconn{k}"] = _flag(cond)
        conn.append(cond)
    any_conn = F.lit(False)
    for c in conn:
        any_conn = any_conn | F.coalesce(c, F.lit(False))
    no_conn = ~any_conn
    flags[f"mpconn{n_conn}"] = _flag((d == 1) & no_conn)
    for k in range(1, n_post):
        flags[f"mppost{k}"] = _flag(_all_equal([at(-j) for j in range(0, k)], 0) & (at(-k) == 1))
    flags[f"mppost{n_post}"] = _flag(_all_equal([at(-j) for j in range(0, n_post + 1)], 0))
    order = [f"mpprior{k}" for k in range(1, n_prior + 1)] + [
        f"mpconn{k}" for k in range(1, n_conn + 1)] + [f"mppost{k}" for k in range(1, n_post + 1)]
    return df.withColumns({k: flags[k] for k in order})


def flag_counts(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """How many rows each 0/1 flag switches on, with the row count."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.sum(F.col(f)).cast("long").alias(f) for f in flags])
    long = agg.unpivot("n_rows", list(flags), "flag", "n_set")
    return long.select("flag", F.col("n_set").cast("long"), F.col("n_rows").cast("long"))


def treatment_spells(df: DataFrame, treat: str, unit: str, time: str) -> DataFrame:
    """Maximal runs of consecutive treated rows per unit.

    A row with 0 or null ends a run; a missing period does not.
    """
    w = unit_window(unit, time)
    on = F.coalesce(F.col(treat) == 1, F.lit(False))
    prev_on = F.coalesce(F.lag(on, 1).over(w), F.lit(False))
    start = (on & ~prev_on).cast("int")
    numbered = df.select(unit, time, on.alias("_on"), start.alias("_start")).withColumn(
        "spell_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return (
        numbered.filter("_on")
        .groupBy(unit, "spell_no")
        .agg(F.min(time).alias("first_year"), F.max(time).alias("last_year"),
             F.count(F.lit(1)).alias("n_rows"))
    )


def panel_balance(df: DataFrame, unit: str, time: str, first: int, last: int) -> DataFrame:
    """Per unit: periods present, span, gaps, and whether all periods are present."""
    g = df.groupBy(unit).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min(time).alias("first_year"),
        F.max(time).alias("last_year"),
        F.count_distinct(time).alias("_distinct"),
        F.count_distinct(F.when(F.col(time).between(first, last), F.col(time))).alias("_in_range"),
    )
    n_gaps = (F.col("last_year") - F.col("first_year") + 1 - F.col("_distinct")).cast("long")
    return g.select(
        unit, F.col("n_years").cast("long"), "first_year", "last_year", n_gaps.alias("n_gaps"),
        (F.col("_in_range") == (last - first + 1)).alias("balanced"),
    )


def sort_panel(df: DataFrame, unit: str, time: str, position: str = "position") -> DataFrame:
    """Rows in ``(unit, time)`` order with a gapless 1-based position."""
    return global_positions(df, [F.asc_nulls_last(unit), F.asc_nulls_last(time)], position)
