"""DataFrame-to-DataFrame operators: flagging, audits, remediation, profiles,
duplicates, fault injection and entity resolution."""
