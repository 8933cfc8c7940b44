"""Synthetic websites, each generated from one random choice per design option."""

import random

from tests.llm.corpus import prose

DESIGN_OPTIONS = {
    "naming": ["tags", "words", "codes", "none"],
    "title": ["inside", "before", "boxed"],
    "paragraphs": ["p", "unclosed", "div", "breaks", "sections", "mixed"],
    "comments": ["none", "fields", "list", "bold name", "signed", "plain"],
    "sidebar": ["none", "links", "teasers", "prose", "fixed"],
    "sidebar_place": ["before", "after"],
    "advert": ["none", "outside", "linked within", "fixed within", "varied within"],
    "frame": ["flat", "columns", "table"],
}

# Markup for each page section, for sites that use semantic HTML tags and for those that use CSS class names.
SEMANTIC_TAGS = {
    "menu": "nav",
    "head": "header",
    "story": "article",
    "side": "aside",
    "foot": "footer",
    "advert": "aside",
}
CSS_CLASS_NAMES = {
    "menu": "menu",
    "head": "site-header",
    "story": "post",
    "side": "sidebar",
    "foot": "footer",
    "advert": "ad-slot",
    "notice": "cookie-bar",
    "thread": "comments",
    "reply": "comment",
}


def generate_site_design(seed):
    rng = random.Random(seed)
    return {option: rng.choice(choices) for option, choices in DESIGN_OPTIONS.items()}


def generate_page(design, seed):
    """Generate a page with the given design and return its HTML and article text."""
    rng = random.Random(seed)

    def generate_text(min_words, max_words):
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    def render_links(count):
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{generate_text(1, 4)}</a></li>'
                for n in range(count)
            )
            + "</ul>"
        )

    def wrap(section, content):
        naming = design["naming"]
        tag = SEMANTIC_TAGS.get(section, "div") if naming == "tags" else "div"
        class_name = {"codes": f"k{sum(section.encode()) % 97}q", "none": ""}.get(
            naming, CSS_CLASS_NAMES.get(section, section)
        )
        attributes = f' class="{class_name}"' if class_name and tag == "div" else ""
        return f"<{tag}{attributes}>{content}</{tag}>" if content else ""

    title = generate_text(4, 8)
    paragraphs = [generate_text(3, 90) for _ in range(rng.randint(1, 9))]
    paragraph_templates = {
        "p": ["<p>{}</p>"],
        "unclosed": ["<p>{}"],
        "div": [wrap("para", "{}")],
        "breaks": ["{}<br><br>"],
        "sections": ["<section><p>{}</p></section>"],
        "mixed": [
            "<p>{}</p>",
            "<h2>{}</h2>",
            "<pre>{}</pre>",
            "<ol><li>{}</ol>",
            "<table><tr><td>{}</table>",
        ],
    }[design["paragraphs"]]
    ending_templates = ["{} {}"] * 4 + ['{} <a href="/source">{}</a>']
    body = [
        rng.choice(paragraph_templates).format(
            rng.choice(ending_templates).format(*text.rsplit(" ", 1))
        )
        for text in paragraphs
    ]
    inline_ads = {
        "linked within": f'<a href="/buy">{generate_text(4, 9)}</a>',
        "fixed within": "Try our new app today.",
        "varied within": f'{generate_text(6, 14)} <a href="/buy">Learn more</a>',
    }
    body.insert(
        rng.randint(1, len(body)), wrap("advert", inline_ads.get(design["advert"], ""))
    )

    heading, body = f"<h1>{title}</h1>", "".join(body)
    article = {
        "inside": wrap("story", heading + body),
        "before": wrap("story", heading + wrap("text", body)),
        "boxed": wrap("story", wrap("lead", heading) + wrap("text", body)),
    }[design["title"]]

    comment_template = {
        "none": "",
        "fields": wrap("reply", wrap("who", "{0}") + wrap("said", "<p>{1}</p>")),
        "list": "<li><h4>{0}</h4><p>{1}</p></li>",
        "bold name": wrap("reply", "<p><b>{0}</b> {1}</p>"),
        "signed": wrap("reply", "<p>{1}</p><span>{0}</span>"),
        "plain": wrap("reply", "<p>{1}</p>"),
    }[design["comments"]]
    comments = "".join(
        comment_template.format(generate_text(1, 2), generate_text(10, 60))
        for _ in range(rng.randint(0, 8))
    )
    comment_thread = wrap(
        "thread", f"<ol>{comments}</ol>" if design["comments"] == "list" else comments
    )

    teasers = "".join(
        f'<div><a href="/{n}">{generate_text(3, 6)}</a><p>{generate_text(10, 25)}</p></div>'
        for n in range(4)
    )
    sidebars = {
        "links": render_links(8),
        "teasers": teasers,
        "prose": f"<p>{generate_text(30, 80)}</p>",
        "fixed": prose(1, 400),
    }
    columns = [
        article + comment_thread,
        wrap("side", sidebars.get(design["sidebar"], "")),
    ]
    layouts = {
        "flat": "{}{}",
        "columns": wrap("row", wrap("col", "{}") * 2),
        "table": "<table><tr><td>{}<td>{}</table>",
    }
    sections = [
        wrap("notice", "We use cookies to make this site work for you."),
        wrap("head", f'<a href="/">Example</a>{wrap("menu", render_links(6))}'),
        wrap("advert", generate_text(8, 20)) if design["advert"] == "outside" else "",
        layouts[design["frame"]].format(
            *columns[:: -1 if design["sidebar_place"] == "before" else 1]
        ),
        wrap("foot", f"<p>{generate_text(8, 20)}</p>"),
    ]
    return "".join(sections), " ".join([title, *paragraphs])
