"""Trigger, rate limit and output options for streaming jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StreamOptions:
    """Settings that may change between runs of a job without changing its result."""

    files_per_batch: int | None = 1
    """Maximum number of new files per batch; ``None`` reads all available files."""
    once: bool = False
    """Process the files available at startup and then stop, instead of watching for more."""
    interval: str = "1 second"
    """Trigger interval at which to poll for new files."""
    show_rows: int = 1000
    """Maximum number of report rows printed after each batch; 0 disables printing."""
    bytes_per_batch: int | None = None
    """Maximum total size of new files per batch. Overrides ``files_per_batch`` if set."""
    max_write_tasks: int | None = 64
    """Maximum tasks writing a batch's updated counts, one file each; ``None`` means no limit."""

    def __post_init__(self) -> None:
        for name in ("files_per_batch", "bytes_per_batch", "max_write_tasks"):
            if (limit := getattr(self, name)) is not None and limit < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def trigger(self) -> dict[str, bool | str]:
        """The keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"availableNow": True} if self.once else {"processingTime": self.interval}
        )


DEFAULT_OPTIONS = StreamOptions()
