"""Job entry points that read inputs, apply a plan and write the result. All are safe to rerun."""
