"""Dashboard models and the reports built on them, with one package per subject area."""
