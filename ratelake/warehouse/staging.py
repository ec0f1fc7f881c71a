"""The staging directory that holds a table's new partitions until they are published."""

from ratelake.workspace import Folder

STAGING_DIR = "_staging"
REPLACED_MARKER = "_REPLACED"
READY_MARKER = "_READY"
PUBLISHED_MARKER = "_PUBLISHED"


class IncompleteWriteError(RuntimeError):
    """Raised when a table has an unfinished write, so a read could miss rows."""


def list_unpublished_stages(table_dir: Folder) -> list[str]:
    """Return the names of staged writes that are complete but not yet fully published."""
    marker_paths = table_dir.glob(
        f"{STAGING_DIR}/*/{{{READY_MARKER},{PUBLISHED_MARKER}}}"
    )
    return [
        stage
        for _, stage, marker in marker_paths
        if marker == READY_MARKER
        and (STAGING_DIR, stage, PUBLISHED_MARKER) not in marker_paths
    ]


def require_published(table_dir: Folder) -> None:
    if list_unpublished_stages(table_dir):
        raise IncompleteWriteError(
            f"a write to {table_dir.path} is under way or was cut short; wait for it, or run the load again to finish it"
        )
