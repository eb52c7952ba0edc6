"""Maintenance jobs that keep the stored transaction table up to date."""
