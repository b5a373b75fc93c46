SELECT name, revenue FROM name_share
