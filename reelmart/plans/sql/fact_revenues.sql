SELECT * FROM keyed_facts
