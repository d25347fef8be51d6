"""Settings that come from the deployment rather than from job arguments.

A setting ``a.b`` is read from the Spark property ``spark.roadworthy.a.b``, falling back to the environment
variable ``ROADWORTHY_A_B``.
"""

import os
from datetime import date

from pyspark.sql import SparkSession

from roadworthy.operators.sealing import FernetKey

# The default run date, which is the end of the reporting period. It is a constant rather than the current
# date so that reruns are deterministic.
RUN_DATE = date(2026, 6, 30)


def get_setting(spark: SparkSession, name: str, default: str | None = None) -> str:
    """Return a setting's value. Raises ``LookupError`` if it is unset and no default is given."""
    spark_property = f"spark.roadworthy.{name}"
    env_var = f"ROADWORTHY_{name.replace('.', '_').upper()}"
    value = spark.conf.get(spark_property, None) or os.environ.get(env_var) or default
    if value is None:
        raise LookupError(
            f"Set the Spark property {spark_property} or the environment variable {env_var}"
        )
    return value


def get_encryption_key(spark: SparkSession, generation: str = "current") -> FernetKey:
    """Return the ``old``, ``current`` or ``next`` encryption key. Spark redacts "secret" properties in its logs."""
    return FernetKey.from_text(get_setting(spark, f"secret.{generation}"))
