"""Job input and output settings, read from arguments or ``TENDERLAKE_*`` environment variables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from tenderlake.errors import MissingInputError, UsageError
from tenderlake.sinks.scratch import new_run_folder

ENV_PREFIX = "TENDERLAKE_"


@dataclass(frozen=True)
class Settings:
    """Folders, database and run options for a refresh. Folders may be on any file system that Spark can access."""

    input_dir: str | None = field(
        default=None, metadata={"help": "folder with the delivered CSV files"}
    )
    lake_dir: str | None = field(
        default=None, metadata={"help": "folder of the raw Parquet tables"}
    )
    marts_dir: str | None = field(
        default=None, metadata={"help": "folder of the four marts"}
    )
    warehouse_dir: str | None = field(
        default=None, metadata={"help": "folder in which warehouse tables are created"}
    )
    database: str = field(
        default="analytics", metadata={"help": "database of the warehouse tables"}
    )
    threshold_method: str = field(
        default="exact", metadata={"help": "high-value thresholds: exact or approx"}
    )
    retry_delay: float = field(
        default=120.0, metadata={"help": "seconds before a failed stage is retried"}
    )
    run_id: str = field(
        default_factory=lambda: uuid.uuid4().hex,
        metadata={
            "help": "name of this refresh; give that of a stopped one to keep the marts that it finished"
        },
    )
    jdbc_url: str | None = field(
        default=None,
        repr=False,
        metadata={"help": "database to mirror the warehouse to"},
    )
    jdbc_user: str | None = field(
        default=None, metadata={"help": "user of that database"}
    )
    jdbc_password: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.threshold_method not in ("exact", "approx"):
            raise UsageError(
                f"The threshold method must be exact or approx, not {self.threshold_method!r}"
            )
        if not self.run_id:
            raise UsageError("The run id must not be empty")

    @classmethod
    def from_env(
        cls, environ: Mapping[str, str] = os.environ, **overrides: Any
    ) -> Settings:
        """Load settings from variables such as ``TENDERLAKE_LAKE_DIR``. Non-None overrides take precedence."""
        values = {
            f.name: environ[name]
            for f in fields(cls)
            if environ.get(name := ENV_PREFIX + f.name.upper())
        }
        values.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        settings = cls(**values)
        return replace(settings, retry_delay=float(settings.retry_delay))

    def require(self, *names: str) -> Settings:
        """Validate that the given settings are set, raising ``MissingInputError`` with all the missing names."""
        missing = [
            ENV_PREFIX + name.upper() for name in names if getattr(self, name) is None
        ]
        if missing:
            raise MissingInputError(f"Missing settings: {', '.join(missing)}")
        return self

    def with_default_folders(self, spark: SparkSession) -> Settings:
        """Return a copy with unset output folders placed under a new run folder in the shared scratch space."""
        root = new_run_folder(spark, "refresh")
        return replace(
            self,
            lake_dir=self.lake_dir or f"{root}/lake",
            marts_dir=self.marts_dir or f"{root}/marts",
            warehouse_dir=self.warehouse_dir or f"{root}/warehouse",
        )


def resolve_settings(spark: SparkSession, settings: Settings | None) -> Settings:
    """Return the given settings, or load them from the environment, with defaults for unset output folders."""
    return (settings or Settings.from_env()).with_default_folders(spark)
