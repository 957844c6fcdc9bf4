"""Default lookup data of the job-postings pipeline.

These values define what the collector and the warehouse compute, so they are
kept exactly as the job board's pipeline uses them. Every operator takes its
lookup as a parameter and defaults to the values here.
"""

from __future__ import annotations

# Site the postings come from, and the base URL relative card links resolve against.
SOURCE_NAME = "emplois.example"
SITE_ROOT = "https://emplois.example"

# Collector's tech keywords: an offer is tech when one occurs in its lower-cased text.
TECH_KEYWORDS = (
    "data engineer", "data scientist", "big data", "machine learning", "ia", "intelligence artificielle",
    "devops", "cloud", "azure", "aws", "gcp", "kubernetes", "docker", "spark", "kafka", "airflow", "databricks",
    "python", "java", "spring", "javascript", "react", "angular", "nodejs", "php", "symfony",
    "fullstack", "backend", "frontend", "sql", "oracle", "pl/sql", "power bi", "tableau",
    "etl", "elt", "cybersecurity", "sécurité", "ingenieur", "développeur", "architecte",
    "administrateur", "support technique", "devsecops",
)

# Warehouse skill vocabulary, matched in posting teasers (written as reported).
SKILLS = (
    "Python", "SQL", "Java", "JavaScript", "TypeScript",
    "Scala", "R", "C++", "C#", "PHP", "Go", "Rust",
    "Spark", "Hadoop", "Kafka", "Hive", "Flink",
    "Airflow", "dbt", "Luigi",
    "Docker", "Kubernetes", "Terraform", "Ansible",
    "AWS", "Azure", "GCP", "Google Cloud",
    "Snowflake", "BigQuery", "Redshift", "PostgreSQL",
    "MySQL", "MongoDB", "Redis", "Elasticsearch",
    "Power BI", "Tableau", "Looker", "Metabase",
    "TensorFlow", "PyTorch", "Scikit-learn", "Keras",
    "Machine Learning", "Deep Learning", "NLP",
    "Git", "CI/CD", "Jenkins", "GitLab",
    "React", "Angular", "Vue", "Node.js",
    "Spring", "Django", "Flask", "FastAPI",
    "Linux", "Shell", "PowerShell",
    "Excel", "Power Query", "VBA",
    "Agile", "Scrum", "JIRA",
)

# Collector's city aliases: lower-cased, stripped spelling -> city.
CITY_ALIASES = {
    "casa": "Casablanca",
    "casablanca": "Casablanca",
    "rabat": "Rabat",
    "sale": "Salé",
    "technopolis": "Technopolis (Salé)",
    "fes": "Fès",
    "marrakech": "Marrakech",
    "tanger": "Tanger",
    "kenitra": "Kénitra",
    "agadir": "Agadir",
}

# Detail-page selectors, in priority order; the first that matches gives the text.
DETAIL_SELECTORS = (
    "div#job-description",
    "div.description-offre",
    "div.contenu",
    "section.job-details",
    "div.job-description",
    ".offre-description",
    "div.text-justify",
)
# Characters of whole-page text kept when no selector gives text.
DETAIL_FALLBACK_CHARS = 4000
# Characters of a card teaser kept.
TEASER_CHARS = 450

# Warehouse contract rules: first lower-cased substring that occurs wins.
CONTRACT_RULES = (
    (("cdi",), "CDI"),
    (("cdd",), "CDD"),
    (("stage",), "Stage"),
    (("freelance",), "Freelance"),
    (("alternance",), "Alternance"),
    (("interim", "intérim"), "Intérim"),
)
CONTRACT_UNKNOWN = "Non précisé"

# Remote-work answers, compared lower-cased and untrimmed.
REMOTE_YES = ("oui", "yes", "hybride", "partiel", "full")
REMOTE_NO = ("non", "no")

# Warehouse tech flag: lower-cased substrings looked for in sector, title and teaser.
TECH_SECTOR_TERMS = ("informatique", "internet", "multimédia", "telecom", "data")
TECH_TITLE_TERMS = (
    "data", "engineer", "développeur", "developer", "devops", "cloud", "python",
    "machine learning", "fullstack", "backend", "frontend", "java", "software",
)
TECH_TEASER_TERMS = ("spark", "hadoop", "kafka", "docker", "big data", "machine learning")

# Experience bands on the minimum years: (low, high or None for open-ended, label).
EXPERIENCE_BANDS = (
    (0, 0, "Débutant"),
    (1, 2, "Junior (1-2 ans)"),
    (3, 5, "Intermédiaire (3-5 ans)"),
    (6, 10, "Confirmé (6-10 ans)"),
    (11, None, "Expert (10+ ans)"),
)
EXPERIENCE_UNKNOWN = "Non précisé"
REGION_UNKNOWN = "Non précisé"

# Salary amount: 4-6 digits followed by a dirham unit (Java syntax).
SALARY_PATTERN = r"(?iU)\d{1,3}[.,\s]?\d{3}\s*(?:mad|dh|dirham)"
# Experience: a whole value holding a year range, the first number, and the end of the first pair.
EXPERIENCE_RANGE_TEST = r"\A.*\d+\s*[àa-]\s*\d+\s*an.*\z"
EXPERIENCE_FIRST_NUMBER = r"(\d+)"
EXPERIENCE_PAIR_END = r"\d+\s*[àa-]\s*(\d+)"
EXPERIENCE_BEGINNER_TERMS = ("débutant", "sans expérience")

# Batch files the collector lands: offres_tech_<node>_<keyword>_<yyyyMMdd>_<HHmm>.json
BATCH_FILE_GLOB = "offres_tech_*.json"
