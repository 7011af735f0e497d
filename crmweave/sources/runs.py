"""Manifests and success markers that track which run owns an output folder and whether it has completed."""

import json
from typing import Any

from crmweave.sources.storage import Folder

_MANIFEST_FILE = "_job.json"
_SUCCESS_MARKER = "_SUCCESS"


def reserve_output(
    folder: Folder, settings: dict[str, Any], allow_appended_data: bool = False
) -> None:
    """Reserve an output folder for a run, or verify that it holds an earlier attempt of the same run.

    Jobs reuse existing tables in their output folder. That is only safe if the same job wrote
    them with the same settings, so any other folder is rejected. With ``allow_appended_data``,
    additional data folders may follow those that the run started with.
    """
    manifest = json.dumps(settings, default=str, indent=2, sort_keys=True)
    if _MANIFEST_FILE in folder:
        stored_settings = json.loads(folder.read_text(_MANIFEST_FILE))
        current_settings = json.loads(manifest)
        if allow_appended_data:
            del current_settings["data"][len(stored_settings["data"]) :]
        if current_settings != stored_settings:
            raise FileExistsError(
                f"{folder.path} belongs to another run; see its {_MANIFEST_FILE}"
            )
    elif any(not entry.startswith(("_", ".")) for entry in folder.names()):
        raise FileExistsError(f"{folder.path} is not empty")
    else:
        folder.write_text(_MANIFEST_FILE, manifest)


def mark_complete(folder: Folder) -> None:
    """Write the success marker that lets downstream jobs read an output folder."""
    folder.write_text(_SUCCESS_MARKER, "")


def is_released(folder: Folder) -> bool:
    """Return whether an output folder has a success marker."""
    return _SUCCESS_MARKER in folder


def require_complete(folder: Folder) -> None:
    """Raise if a folder is missing or its run is incomplete; jobs would otherwise silently read stale tables."""
    if "." not in folder:
        raise FileNotFoundError(f"{folder.path} does not exist")
    if _MANIFEST_FILE in folder and not is_released(folder):
        raise RuntimeError(
            f"{folder.path} holds an unfinished run; run the job in its {_MANIFEST_FILE} again"
        )
