"""Readers that turn raw input tables into typed graph and triple tables."""
