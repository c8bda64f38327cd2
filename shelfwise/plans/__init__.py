"""Whole-job plans and catalog operations over the lake."""
