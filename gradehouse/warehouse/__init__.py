"""The star schema: conforming the sources, merging dimensions and facts, and the student summary."""
