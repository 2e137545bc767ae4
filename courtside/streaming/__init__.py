"""Run-to-completion stream load of landed box scores."""
