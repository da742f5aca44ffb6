"""Failure injection helpers that abort a job at a chosen commit to simulate a node failure."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from seatledger.sources.folders import Folder

INJECTED_FAILURES = {}


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(folder: str, number: int, after: bool = False):
    """Raise `Stopped` just before, or just `after`, commit `number` (zero-based) under `folder`."""
    INJECTED_FAILURES[folder] = count(), number, after
    try:
        yield
    finally:
        del INJECTED_FAILURES[folder]


def patch_commits_for_failure_injection():
    """Return a patch that lets `stop_at_commit` fail table commits and file replacements."""

    def with_failure_injection(commit):
        def wrapper(target_folder, *args):
            for folder, (commit_counter, fail_at, after) in list(
                INJECTED_FAILURES.items()
            ):
                if (
                    target_folder.path.startswith(f"{folder}/")
                    and next(commit_counter) == fail_at
                ):
                    if after:
                        commit(target_folder, *args)
                    raise Stopped
            return commit(target_folder, *args)

        return wrapper

    method_names = ("create_text", "move_into_place")
    return mock.patch.multiple(
        Folder,
        **{
            name: with_failure_injection(getattr(Folder, name)) for name in method_names
        },
    )
