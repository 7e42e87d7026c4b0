"""Test helpers. Expected results are computed without Spark or the library under test."""
