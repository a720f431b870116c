"""Back up a campaign's state folder and restore it after data loss.

A run that finds no baseline creates a new one, which makes every bin due again. Restoring the
folder lets the campaign resume instead.
"""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from bintally.errors import BackupError, BaselineError
from bintally.sources.snapshots import (
    list_baselines,
    get_latest_baseline,
    verify_baseline,
)
from bintally.workspace.backups import BackupStore
from bintally.workspace.leases import Lease
from bintally.workspace.locations import DRAFTS, Location

log = logging.getLogger(__name__)


class RestoreResult(NamedTuple):
    """The restored backup's ``number``, and the reason each newer one was skipped (``passed_over``)."""

    number: int
    passed_over: dict[int, str]


def back_up_state(state_folder: Location, backup_folder: Location) -> int:
    """Back up the entire state folder, holding its lease so that no run can modify it.

    Returns the backup's number.

    Raises:
        BaselineError: The baseline is missing or no longer matches its control totals. Such a
            backup would take precedence over earlier valid ones during a restore.
        StateBusyError: A run is in progress.
    """
    get_latest_baseline(state_folder)
    with Lease(state_folder):
        verify_baseline(state_folder)
        with Lease(backup_folder) as leased_folder:
            return BackupStore(leased_folder).add(state_folder)


def restore_state(backup_folder: Location, state_folder: Location) -> RestoreResult:
    """Restore the latest intact backup into a state folder that has no baseline.

    The backup is verified as it is copied to a staging folder, and only then moved into place. The
    active baseline is moved after all other files, so a restore interrupted before that can be retried.

    Raises:
        BaselineError: The folder already has a baseline.
        BackupError: No backup is intact.
    """
    backups = BackupStore(backup_folder)
    skip_reasons = {}
    with Lease(state_folder) as leased_folder:
        if list_baselines(leased_folder):
            raise BaselineError(
                f"{state_folder} has a baseline, which a restore must not replace"
            )
        for number in reversed(backups.numbers()):
            staging_folder = leased_folder / DRAFTS / f"restored.{uuid.uuid4().hex}"
            error = backups.fault(number, copy_to=staging_folder)
            if error is None:
                verify_baseline(staging_folder)
                _promote_staged_state(staging_folder, leased_folder)
                return RestoreResult(number, skip_reasons)
            log.warning("backup %d cannot be used: %s", number, error)
            skip_reasons[number] = error
    details = "".join(
        f"; backup {number}: {error}" for number, error in skip_reasons.items()
    )
    raise BackupError(f"{backup_folder} holds no intact backup{details}")


def _promote_staged_state(staging_folder: Location, state_folder: Location) -> None:
    baselines_desc = list_baselines(staging_folder)[::-1]
    for name in [
        name for name in staging_folder.names() if name not in baselines_desc
    ] + baselines_desc:
        state_folder.retire(name)
        (staging_folder / name).move_to(state_folder / name)
