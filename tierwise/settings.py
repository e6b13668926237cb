"""Run configuration: source tables, column mappings, row filters and tier rules.

Settings can be loaded from TOML, where every key is optional::

    as_of = 2025-01-31            # treat this as the current date and ignore later events

    [events]
    table = "product_events"      # NAME.parquet in the data directory
    user = "account"              # EventMapping fields
    keep_type = "engagement"

    [users]
    table = "accounts"
    user_type = "plan"            # UserMapping fields

    [tiers]
    power_uses = 40               # TierRules fields
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path
from typing import Any

from tierwise.functions.tiers import DEFAULT_TIER_RULES, TierRules
from tierwise.sources.binding import (
    LOG_EVENT_MAPPING,
    LOG_USER_MAPPING,
    EventMapping,
    UserMapping,
)

_SECTION_SCHEMAS = {
    "events": dict.fromkeys(
        ["table", *(field.name for field in fields(EventMapping))], str
    ),
    "users": dict.fromkeys(["table", "user", "user_type", "signup", "zone"], str),
    "tiers": {field.name: int for field in fields(TierRules)},
}


class SettingsError(ValueError):
    """Raised when a setting is unknown or has an invalid value."""


@dataclass(frozen=True)
class Settings:
    """A data directory and its read configuration. Every job accepts this in place of a path.

    If ``user_table`` is None, all users are treated as having no account record.
    """

    data_dir: str
    event_table: str = "feature_events"
    events: EventMapping = LOG_EVENT_MAPPING
    user_table: str | None = "app_users"
    users: UserMapping = LOG_USER_MAPPING
    rules: TierRules = DEFAULT_TIER_RULES
    as_of: date | None = None

    @classmethod
    def parse(cls, data_dir: str, config: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed TOML. An empty user table name means no user table."""
        _validate_entries(
            config, {"as_of": date, **dict.fromkeys(_SECTION_SCHEMAS, dict)}, ""
        )
        events, users, tiers = (
            _validate_entries(config.get(name, {}), schema, f"{name}.")
            for name, schema in _SECTION_SCHEMAS.items()
        )
        event_table = events.pop("table", cls.event_table)
        user_table = users.pop("table", cls.user_table) or None
        try:
            rules = TierRules(**tiers)
        except ValueError as error:
            raise SettingsError(str(error)) from None
        mappings = {"events": EventMapping(**events), "users": UserMapping(**users)}
        tables = {"event_table": event_table, "user_table": user_table}
        return cls(
            data_dir, **tables, **mappings, rules=rules, as_of=config.get("as_of")
        )


# A job's input: either a data directory path, read with default settings, or explicit settings.
Source = str | Settings


def resolve_settings(source: Source) -> Settings:
    """Return the settings for ``source``, using the defaults if it is a path."""
    return source if isinstance(source, Settings) else Settings(str(source))


def read_toml(path: str | Path) -> dict[str, Any]:
    """Parse a local TOML file into a dictionary."""
    try:
        return tomllib.loads(Path(path).read_text("utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"Cannot read the settings in {path}: {error}") from None


def _validate_entries(
    config: Mapping[str, Any], schema: Mapping[str, type], prefix: str
) -> dict[str, Any]:
    for name, value in config.items():
        if name not in schema:
            raise SettingsError(
                f"Unknown setting {prefix}{name}; there are {', '.join(schema)}"
            )
        if type(value) is not schema[name]:
            raise SettingsError(
                f"{prefix}{name} needs type {schema[name].__name__}: {value!r}"
            )
    return dict(config)
