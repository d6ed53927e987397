"""Control how Spark evaluates expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest


def evaluate_once(expr: Column) -> Column:
    """Return the value of ``expr``, forcing subexpression elimination within a projection.

    Spark only eliminates subexpressions guaranteed to be evaluated at least twice, which excludes
    uses inside ``when`` branches. Codegen also moves a large common subexpression into its own
    method, so it cannot push the scan loop over the JVM's JIT compilation size limit.
    """
    return greatest(expr, expr)
