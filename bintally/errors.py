"""Exceptions raised by campaign jobs."""


class CampaignError(RuntimeError):
    """Base class for errors that abort a job."""


class FeedError(CampaignError):
    """An input is incomplete or cannot be read."""


class MalformedFileError(FeedError):
    """A CSV file is malformed. ``record_no`` is 1-based and excludes the header."""

    _FAULTS = {
        "open_quote": "has a quote that is not closed at the end of its field",
        "long_record": "has more fields than the header",
        "other_header": "shows that the files differ in their headers",
    }

    def __init__(self, file: str, record_no: int, fault: str) -> None:
        record_label = f"record {record_no}" if record_no else "the header"
        super().__init__(f"{record_label} of {file} {self._FAULTS[fault]}")
        self.file = file
        self.record_no = record_no
        self.fault = fault


class EmptyInputError(CampaignError):
    """There is no input data to plan a count from."""


class OngoingAuditError(CampaignError):
    """An earlier audit is still in progress."""


class BaselineError(CampaignError):
    """A baseline is missing, already exists, or is invalid."""


class PublishError(CampaignError):
    """A task could not be published."""


class StateLockedError(CampaignError):
    """Another run is writing to the folder."""


class SettingsMismatchError(CampaignError):
    """The run's settings differ from those used to build the stored state."""


class BackupError(CampaignError):
    """There is no backup to restore."""
