"""Run settings, model fitting, cross-validated search and the end-to-end job."""
