"""Reports on consumption, appliance use and meter health."""
