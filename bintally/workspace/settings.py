"""Record the settings used to build stored state, and reject runs with different settings.

Stow times from different sites are indistinguishable. Without this check, a mistyped setting
would permanently mix data from two sites.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from bintally.config import CampaignConfig
from bintally.errors import SettingsMismatchError
from bintally.workspace.locations import Location

_SETTINGS_FILE = "_settings.json"


def _normalize_setting(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    return sorted(set(value)) if isinstance(value, tuple | list) else value


class SettingsRecord:
    """Selected settings of a run, persisted as a JSON file in a folder."""

    def __init__(
        self, folder: Location, config: CampaignConfig, setting_names: Sequence[str]
    ) -> None:
        self._folder = folder
        self._values = {
            name: _normalize_setting(getattr(config, name)) for name in setting_names
        }

    def exists(self) -> bool:
        return (self._folder / _SETTINGS_FILE).exists()

    def write(self) -> None:
        """Persist the run's settings. Must be called before any state is written."""
        spark = self._folder.spark
        self._folder.put_with(
            _SETTINGS_FILE, lambda path: Location(spark, path).write_json(self._values)
        )

    def require_same(self) -> None:
        """Raise ``SettingsMismatchError`` if a stored setting differs. List order is ignored."""
        stored_settings = (
            (self._folder / _SETTINGS_FILE).read_json() if self.exists() else {}
        )
        mismatches = [
            f"{name} {stored_settings[name]!r}, not {value!r}"
            for name, value in self._values.items()
            if stored_settings.get(name, value) != value
        ]
        if mismatches:
            raise SettingsMismatchError(
                f"{self._folder} was filled with {'; '.join(mismatches)}"
            )
