"""Column expressions shared by the jobs. All run inside the JVM except the two
text decoders in ``text``, which are Arrow-batched pandas UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(fn, **values: Column) -> Column:
    """Evaluate ``values`` once per row and apply ``fn`` to them as one struct.

    Catalyst inlines a column's defining expression wherever it is used; inside
    a lambda that means once per array element. Passing expensive inputs (for
    example fields parsed out of a whole document) as the argument of a
    one-element ``transform`` computes them once and hands the lambda a bound
    variable instead.
    """
    packed = F.array(F.struct(*[v.alias(k) for k, v in values.items()]))
    return F.element_at(F.transform(packed, fn), 1)


def select_once(df: DataFrame, keys: list[str], *values: Column) -> DataFrame:
    """The ``keys`` and the named ``values``, each value computed once per row.

    Catalyst moves a filter below the projection that it reads, and repeats there
    the whole expression of every column it names. Filters on what a generator
    returns stay above it, so values parsed out of a text are best returned by one.
    """
    return df.select(*keys, F.inline(F.array(F.struct(*values))))
