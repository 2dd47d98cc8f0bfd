"""Expose the shared pytest fixtures to the test suite."""

from tests.fixtures import data_dir, frame, spark

__all__ = ["data_dir", "frame", "spark"]
