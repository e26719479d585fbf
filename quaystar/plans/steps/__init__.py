"""Individual load steps, run as standalone jobs over full tables.

Use these to inspect each stage's output when debugging a loaded value. They call the same
functions as the loads.
"""
