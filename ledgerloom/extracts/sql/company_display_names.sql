SELECT _id AS societyId, name, replace(name, '+Simple', 'Plus Simple') AS societyName FROM societies
