"""Fault injection for interrupting a job at a specific point."""

from contextlib import contextmanager

import pytest

from cohortspark.sources.files import Folder


@contextmanager
def stopped_before_finishing(version_file: str):
    """Interrupt the job after a table's data files are written but before they are committed."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder, relative_path, text):
        if relative_path.startswith(version_file):
            raise InterruptedError
        original_create_text(folder, relative_path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_on_commit)
        yield
