"""Deployment settings: databases, custom client names and page categories, and the profile service.

``settings.example.toml`` shows every section. The settings file contains no secrets, only the names of the
environment variables that hold them.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from houselights.functions.pages import PAGE_TYPES
from houselights.sources.jdbc import Database, Split
from houselights.sources.profile_service import (
    ClientCredentials,
    RequestPolicy,
    ProfileService,
    make_http_transport,
)
from houselights.sources.raw import RAW_SCHEMAS, Sources


def _read_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise LookupError(
            f"the settings name the environment variable {env_var}, which is not set"
        )
    return os.environ[env_var]


def _build_database(
    spark: SparkSession,
    url: str,
    password_variable: str | None = None,
    **properties: str,
) -> Database:
    if password_variable:
        properties["password"] = _read_secret(password_variable)
    return Database(spark, url, properties)


def _build_profile_service(
    url: str, secret_variable: str, policy: Mapping | None = None, **credentials: str
) -> ProfileService:
    return ProfileService(
        ClientCredentials(_read_secret(secret_variable), **credentials),
        make_http_transport(url),
        RequestPolicy(**policy or {}),
    )


@dataclass(frozen=True)
class Settings:
    """The sections of a settings file. All are optional."""

    databases: Mapping[str, Mapping] = field(default_factory=dict)
    inputs: Mapping[str, Mapping] = field(default_factory=dict)
    platforms: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    page_types: Mapping[str, Sequence[str]] = field(default_factory=dict)
    profile_service: Mapping | None = None

    def __post_init__(self) -> None:
        if unknown_inputs := self.inputs.keys() - RAW_SCHEMAS.keys():
            raise ValueError(
                f"unknown inputs {sorted(unknown_inputs)}; choose from {', '.join(RAW_SCHEMAS)}"
            )

    @classmethod
    def read(cls, path: str) -> Settings:
        """Load settings from a TOML file."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def database(self, spark: SparkSession, name: str) -> Database:
        """Return the database configured under ``name``."""
        if name not in self.databases:
            raise LookupError(f"the settings have no section [databases.{name}]")
        return _build_database(spark, **self.databases[name])

    def apply_to(self, sources: Sources) -> Sources:
        """Return a copy of ``sources`` with the configured database inputs, extra client names and profile service."""
        scans = {
            name: self._scan(sources.spark, **input_config)
            for name, input_config in self.inputs.items()
        }
        platform_mappings = {
            feed: {**getattr(sources.platforms, feed), **overrides}
            for feed, overrides in self.platforms.items()
        }
        service = (
            _build_profile_service(**self.profile_service)
            if self.profile_service
            else sources.profile_service
        )
        return replace(
            sources,
            overrides={**sources.overrides, **scans},
            platforms=sources.platforms._replace(**platform_mappings),
            profile_service=service,
        )

    def all_page_types(self) -> dict[str, list[str]]:
        """Return the default page types merged with the configured categories."""
        return {
            name: [*PAGE_TYPES.get(name, ()), *self.page_types.get(name, ())]
            for name in {**PAGE_TYPES, **self.page_types}
        }

    def _scan(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        split: Mapping | None = None,
    ) -> DataFrame:
        return self.database(spark, database).scan(
            table, Split(**split) if split else None
        )
