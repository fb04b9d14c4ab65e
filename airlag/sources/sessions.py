"""Run a query plan with configuration overrides without modifying the caller's session."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the caller's configuration and apply `overrides`."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) == value:
            continue
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A second `getOrCreate` can leave application-wide settings in the caller's session.
            if key in overrides or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return `df` bound to another session. File scans keep their original configuration."""
    view_name = f"airlag_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
