"""Star schema reports. Unless noted otherwise, facts are included regardless of status or sign."""
