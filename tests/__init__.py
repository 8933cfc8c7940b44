"""Tests for the mealgrid package."""
