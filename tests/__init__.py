"""Tests for the fleetpulse library."""
