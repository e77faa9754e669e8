"""Build profile service requests: JSON payloads that are signed and percent-encoded into a query string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "|"


def build_request_data(uuids: Column, ip_address: str, origin: str) -> Column:
    """Build the compact JSON request payload for an array of account IDs."""
    ids = F.array_join(uuids, ID_SEPARATOR)
    return F.to_json(
        F.struct(
            F.lit(ip_address).alias("uip"),
            ids.alias("uuid"),
            F.lit(origin).alias("from"),
        )
    )


def sign_params(params: Mapping[str, Column], secret: Column) -> Column:
    """Return the SHA-1 hex digest of the key-sorted ``key=value`` pairs followed by the secret, all lowercased."""
    pairs = [(key, params[key]) for key in sorted(params)] + [("secret_key", secret)]
    return F.sha1(
        F.lower(
            F.concat_ws(
                "&", *(F.concat(F.lit(f"{key}="), value) for key, value in pairs)
            )
        )
    )


def percent_encode(text: Column) -> Column:
    """URL-encode a string. Spaces become ``%20`` rather than ``+`` so that every decoder handles them correctly."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def build_query_string(params: Mapping[str, Column]) -> Column:
    """Build a ``key=value&...`` query string, preserving parameter order."""
    return F.concat_ws(
        "&",
        *(
            F.concat(F.lit(f"{key}="), percent_encode(value))
            for key, value in params.items()
        ),
    )
