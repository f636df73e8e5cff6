"""End-to-end jobs and catalog plans built from the operators."""
